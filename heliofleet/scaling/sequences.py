"""Runs, gaps and neighbours in time series, without sorting an entire series in a single task.

Each series is first partitioned by day. A second, far smaller stage combines only the boundary rows, at most two per
day, across days. Rows must be unique by their keys and ``reading_time``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.times import DAY, add_seconds

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


def find_runs(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    same: Sequence[str] = (),
    max_step_seconds: int | None = None,
    min_readings: int = 1,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Find maximal runs of consecutive rows (gaps and islands).

    Returns one row per run, with the keys, ``same``, ``first_time``, ``last_time``, ``n_readings`` and ``totals``.

    Args:
        same: Columns that must be constant within a run, using null-safe equality.
        max_step_seconds: Maximum interval between consecutive rows of a run.
        min_readings: Minimum run length. Shorter runs are dropped.
        totals: Additional aggregates by column name, such as ``{"kw": "sum(kw)"}``. Each is applied to the rows and
            then to its own partial results.
    """
    totals = dict(totals or {})
    keys_sql = ", ".join(keys)
    day_window = f"PARTITION BY {keys_sql}, _day ORDER BY first_time"
    cross_day_window = f"PARTITION BY {keys_sql}, _lane ORDER BY first_time"

    def merge_segments(
        segments: DataFrame,
        window: str,
        partition_col: str,
        merge_condition: str,
        **extra_aggs: str,
    ) -> DataFrame:
        conditions = [
            merge_condition,
            *(f"{name} <=> lag({name}) OVER ({window})" for name in same),
        ]
        previous_end = f"lag(last_time) OVER ({window})"
        if max_step_seconds is None:
            conditions.append(f"{previous_end} IS NOT NULL")
        else:
            conditions.append(
                f"first_time <= {add_seconds(previous_end, max_step_seconds)}"
            )
        run_aggs = {
            "first_time": "min(first_time)",
            "last_time": "max(last_time)",
            "n_readings": "sum(n_readings)",
        }
        return (
            segments.selectExpr("*", f"if({' AND '.join(conditions)}, 0, 1) AS _starts")
            .selectExpr("*", f"sum(_starts) OVER ({window} {CUMULATIVE_FRAME}) AS _run")
            .groupBy(*keys, partition_col, "_run", *same)
            .agg(*alias_exprs(**run_aggs, **totals, **extra_aggs))
            .drop("_run")
        )

    points = rows.selectExpr(
        *keys,
        *same,
        *totals,
        "reading_time AS first_time",
        "reading_time AS last_time",
        "1L AS n_readings",
        f"{DAY} AS _day",
    ).selectExpr(
        "*",
        f"lag(last_time) OVER ({day_window}) IS NULL AS _opens_day",
        f"lead(first_time) OVER ({day_window}) IS NULL AS _closes_day",
    )
    daily_runs = (
        merge_segments(
            points,
            day_window,
            "_day",
            "true",
            _opens_day="max(_opens_day)",
            _closes_day="max(_closes_day)",
        )
        .filter(f"_opens_day OR _closes_day OR n_readings >= {min_readings}")
        .selectExpr("*", "if(_opens_day OR _closes_day, NULL, _day) AS _lane")
    )
    return (
        merge_segments(daily_runs, cross_day_window, "_lane", "_opens_day")
        .filter(f"n_readings >= {min_readings}")
        .selectExpr(*keys, *same, "first_time", "last_time", "n_readings", *totals)
    )


def find_gaps(
    rows: DataFrame, keys: Sequence[str], min_seconds: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Find consecutive rows at least ``min_seconds`` apart, returning the keys, ``last_seen`` and ``next_seen``.

    Args:
        carry: Columns to include from the rows before and after the gap, as ``last_<name>`` and ``next_<name>``.
    """
    keys_sql = ", ".join(keys)
    columns_by_suffix = {"seen": "reading_time", **{name: name for name in carry}}
    day_window = f"PARTITION BY {keys_sql}, _day ORDER BY next_seen"
    is_gap = f"next_seen >= {add_seconds('last_seen', min_seconds)}"
    is_day_boundary = "(last_seen IS NULL OR _closes_day)"
    cross_day_window = (
        f"PARTITION BY {keys_sql}, if({is_day_boundary}, NULL, _day) ORDER BY next_seen"
    )
    return (
        rows.selectExpr(
            *keys,
            *(
                f"{column} AS next_{suffix}"
                for suffix, column in columns_by_suffix.items()
            ),
            f"{DAY} AS _day",
        )
        .selectExpr(
            "*",
            *(
                f"lag(next_{suffix}) OVER ({day_window}) AS last_{suffix}"
                for suffix in columns_by_suffix
            ),
            f"lead(next_seen) OVER ({day_window}) IS NULL AS _closes_day",
        )
        .filter(f"{is_day_boundary} OR {is_gap}")
        .selectExpr(
            *keys,
            *(
                f"if(last_seen IS NULL, lag(next_{suffix}) OVER ({cross_day_window}), last_{suffix}) AS last_{suffix}"
                for suffix in columns_by_suffix
            ),
            *(f"next_{suffix}" for suffix in columns_by_suffix),
        )
        .filter(is_gap)
    )


def compute_cumulative_sums(
    query_points: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum the value columns of ``rows`` per series, up to and including the time of each distinct query point."""
    value_cols = [name for name in rows.columns if name not in (*keys, "reading_time")]
    flagged_points = (
        query_points.select(*keys, "reading_time")
        .distinct()
        .selectExpr("*", "true AS _probe")
    )
    timeline = flagged_points.unionByName(rows, allowMissingColumns=True).selectExpr(
        "*", f"{DAY} AS _day"
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    day_window = f"OVER ({partition_clause}, _day ORDER BY reading_time)"
    cross_day_window = f"OVER ({partition_clause} ORDER BY _day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        timeline.selectExpr(
            *keys,
            "_day",
            "reading_time",
            "_probe",
            f"lead(reading_time) {day_window} IS NULL AS _closes_day",
            *(f"sum({name}) {day_window} AS {name}" for name in value_cols),
        )
        .filter("_probe OR _closes_day")
        .selectExpr(
            *flagged_points.columns,
            *(
                f"nvl({name}, 0) + nvl(sum(if(_closes_day, {name}, 0)) {cross_day_window}, 0) AS {name}"
                for name in value_cols
            ),
        )
        .filter("_probe")
        .drop("_probe")
    )


def with_neighbours(
    query_points: DataFrame, anchors: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """As-of join each query point to the previous and next anchor in its series, with no limit on distance.

    ``before`` and ``after`` are structs of the anchor's non-key columns, or null if there is no such anchor. A query
    point must not have the same timestamp as an anchor. Both inputs are scanned twice.
    """
    fields = [
        "reading_time",
        *(name for name in anchors.columns if name not in (*keys, "reading_time")),
    ]
    anchor_structs = anchors.selectExpr(
        *keys, "reading_time", f"struct({', '.join(fields)}) AS _anchor"
    )
    timeline = query_points.unionByName(
        anchor_structs, allowMissingColumns=True
    ).selectExpr("*", f"{DAY} AS _day")
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    query_days = (
        timeline.groupBy(*keys, "_day")
        .agg(
            *alias_exprs(
                _first="min(_anchor)",
                _last="max(_anchor)",
                _probed="max(_anchor IS NULL)",
            )
        )
        .selectExpr(
            *keys,
            "_day",
            "_probed",
            f"max(_last) OVER ({partition_clause} ORDER BY _day {PRECEDING_ROWS_FRAME}) AS _before_day",
            f"min(_first) OVER ({partition_clause} ORDER BY _day DESC {PRECEDING_ROWS_FRAME}) AS _after_day",
        )
        .filter("_probed")
    )
    return (
        timeline.join(query_days, [*keys, "_day"])
        .selectExpr(
            *query_points.columns,
            "_anchor",
            f"coalesce(max(_anchor) OVER ({partition_clause}, _day ORDER BY reading_time {PRECEDING_ROWS_FRAME}), _before_day) AS before",
            f"coalesce(min(_anchor) OVER ({partition_clause}, _day ORDER BY reading_time DESC {PRECEDING_ROWS_FRAME}), _after_day) AS after",
        )
        .filter("_anchor IS NULL")
        .drop("_anchor")
    )
