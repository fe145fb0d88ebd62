"""Clean raw feeds: normalize timestamps, repair DC power scaling and deduplicate readings by first arrival."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.frames import union_all
from heliofleet.functions.times import DAY, parse_time
from heliofleet.scaling import limits
from heliofleet.scaling.checkpoints import scratch_table
from heliofleet.scaling.joins import join_lookup
from heliofleet.scaling.quantiles import exact_quantile
from heliofleet.scaling.timelines import (
    hash_partition_by_day,
    range_partition_by_day,
    dedup_window,
)
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.tables import GENERATION, QUARANTINE, WEATHER

POWER_MEASURES = ("dc_power", "ac_power", "daily_yield", "total_yield")
# Maps the weather feed's measure columns to their stored names.
WEATHER_MEASURES = {
    "ambient_temperature": "ambient_temp",
    "module_temperature": "module_temp",
    "irradiation": "irradiation",
}

AC_DC_RATIO = (
    "CASE WHEN nanvl(dc_power, NULL) > 0 THEN nanvl(ac_power / dc_power, NULL) END"
)

# Expected number of rows sampled from a group at the per-task row limit.
SAMPLED_GROUP_ROWS = 100


def normalize_times(feed: DataFrame) -> DataFrame:
    """Add the parsed ``reading_time`` and ``problem`` (the rejection reason, null for valid rows) to either feed."""
    if _is_parsed(feed):
        return feed
    rules = {
        "bad_time": "reading_time",
        "no_plant": "plant_id",
        "no_inverter": "source_key",
    }
    available_cols = {*feed.columns, "reading_time"}
    when_clauses = " ".join(
        f"WHEN {column} IS NULL THEN '{name}'"
        for name, column in rules.items()
        if column in available_cols
    )
    # Filters cannot be pushed through a generator, so they reuse the parsed time instead of parsing the text again.
    parsed = feed.selectExpr(
        "*", f"explode_outer(array({parse_time('date_time')})) AS reading_time"
    )
    return parsed.selectExpr("*", f"CASE {when_clauses} END AS problem")


def stage_feed(feed: DataFrame) -> DataFrame:
    """Materialize the output of :func:`normalize_times` so downstream steps can reuse it without reparsing."""
    return feed if _is_parsed(feed) else scratch_table(normalize_times(feed))


def _is_parsed(feed: DataFrame) -> bool:
    return {"reading_time", "problem"} <= set(feed.columns)


def filter_valid_rows(feed: DataFrame) -> DataFrame:
    """Return the rows with a parseable timestamp and non-null IDs, including ``reading_time``."""
    return normalize_times(feed).filter("problem IS NULL").drop("problem")


def rejected_rows(**feeds: DataFrame) -> DataFrame:
    """Return the invalid rows of the named feeds in the quarantine table's schema, preserving their raw values."""
    return union_all([_to_quarantine_rows(name, feed) for name, feed in feeds.items()])


def _to_quarantine_rows(feed_name: str, feed: DataFrame) -> DataFrame:
    rejected = (
        normalize_times(feed)
        .filter("problem IS NOT NULL")
        .withColumn("feed", lit(feed_name))
    )
    available_cols = set(rejected.columns)
    return rejected.selectExpr(
        *(
            column if column in available_cols else f"{dtype}(NULL) AS {column}"
            for column, dtype in QUARANTINE.types.items()
        )
    )


def detect_dc_scale(feed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each plant's exact median AC/DC ratio and flag those low enough to indicate misscaled DC power."""
    medians = exact_quantile(
        feed.filter("plant_id IS NOT NULL"), ["plant_id"], AC_DC_RATIO, 0.5
    )
    return medians.selectExpr(
        "plant_id",
        "n_values AS n_ratios",
        "quantile AS median_ratio",
        f"coalesce(quantile < {settings.dc_ratio_floor}D, false) AS needs_fix",
    )


def find_misscaled_plants(
    feed: DataFrame, settings: Settings = DEFAULTS, within: Sequence[str] = ()
) -> DataFrame:
    """Find the plants that :func:`detect_dc_scale` would flag, using a single aggregation pass.

    The median itself is not needed. It is enough to count the ratios on each side of the threshold and,
    on a tie, to average the nearest ratio from each side.

    Args:
        within: Additional grouping columns, such as the source file. Each group is evaluated independently.
    """
    keys = [*within, "plant_id"]
    threshold = f"{settings.dc_ratio_floor}D"
    return (
        feed.filter("plant_id IS NOT NULL")
        .selectExpr(*keys, f"{AC_DC_RATIO} AS ratio")
        .groupBy(*keys)
        .agg(
            *alias_exprs(
                surplus_below=f"count_if(ratio < {threshold}) - count_if(ratio >= {threshold})",
                middle=f"max(if(ratio < {threshold}, ratio, NULL)) / 2 + min(if(ratio >= {threshold}, ratio, NULL)) / 2",
            )
        )
        .filter(f"surplus_below > 0 OR (surplus_below = 0 AND middle < {threshold})")
        .selectExpr(*keys)
    )


def repair_dc_scale(
    feed: DataFrame, misscaled: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rescale DC power for plants from :func:`find_misscaled_plants` and mark their rows ``repaired``. NaN becomes null."""
    measure_exprs = {name: f"nanvl({name}, NULL)" for name in POWER_MEASURES}
    measure_exprs["dc_power"] += f" / if(repaired, {settings.dc_divisor}D, 1)"
    flagged = join_lookup(
        feed,
        misscaled.selectExpr("*", "true AS repaired"),
        misscaled.columns,
        spread_by="arrival_id",
    )
    return flagged.selectExpr(
        *(f"{measure_exprs.get(name, name)} AS {name}" for name in feed.columns),
        "repaired IS NOT NULL AS repaired",
    )


def conform_generation(feed: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Map valid generation rows to the stored column names and replace NaN with null. Duplicates are kept."""
    return filter_valid_rows(feed).selectExpr(
        *within,
        "reading_time",
        "source_key AS inverter_id",
        "arrival_id",
        "plant_id",
        *(f"nanvl({name}, NULL) AS {name}" for name in POWER_MEASURES),
    )


def conform_weather(feed: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Map valid weather rows to the stored column names and replace NaN with null. Duplicates are kept."""
    return filter_valid_rows(feed).selectExpr(
        *within,
        "reading_time",
        "plant_id",
        "arrival_id",
        *(
            f"nanvl({raw_name}, NULL) AS {name}"
            for raw_name, name in WEATHER_MEASURES.items()
        ),
    )


def dedup_generation(
    feed: DataFrame, within: Sequence[str] = (), by_day: bool = False
) -> DataFrame:
    """Keep the first valid row to arrive for each timestamp and inverter, with the row count in ``copies``."""
    use_window = is_large_and_unskewed(feed, [*within, "source_key"])
    return deduplicate_by_arrival(
        conform_generation(feed, within), [*within, *GENERATION.key], by_day, use_window
    )


def dedup_weather(
    feed: DataFrame, within: Sequence[str] = (), by_day: bool = False
) -> DataFrame:
    """Keep the first valid row to arrive for each timestamp and plant, with the row count in ``copies``."""
    use_window = is_large_and_unskewed(feed, [*within, "plant_id"])
    return deduplicate_by_arrival(
        conform_weather(feed, within), [*within, *WEATHER.key], by_day, use_window
    )


def is_large_and_unskewed(feed: DataFrame, series_keys: Sequence[str]) -> bool:
    """Return whether the feed's valid rows exceed the per-task limit while every (series, day) group fits within it.

    This is estimated from a sample, so it may select an execution strategy but must never affect results.
    """
    rows_per_task = limits.group_rows(feed.sparkSession)
    fraction = SAMPLED_GROUP_ROWS / max(rows_per_task, SAMPLED_GROUP_ROWS)
    daily_counts = (
        filter_valid_rows(feed.sample(fraction=fraction, seed=0))
        .groupBy(*series_keys, *alias_exprs(day=DAY))
        .count()
    )
    max_count, total_count = daily_counts.selectExpr(
        "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
    ).first()
    return max_count <= rows_per_task * fraction < total_count


def deduplicate_by_arrival(
    df: DataFrame, keys: Sequence[str], by_day: bool = False, use_window: bool = False
) -> DataFrame:
    """Keep the entire row with the lowest ``arrival_id`` per key, nulls included, with the row count in ``copies``.

    Uses an aggregation by default, so heavily duplicated keys are combined map-side before the shuffle.

    Args:
        by_day: Shuffle with :func:`range_partition_by_day` instead, avoiding a second shuffle when the result is
            written or aggregated by day. Duplicates are then combined on shuffle read.
        use_window: Use a window for large, unskewed input; see :func:`is_large_and_unskewed`. Aggregating such input
            would only fill hash tables, widen the rows and scatter them, so they are shuffled as is and sorted once.
    """
    series_keys = [name for name in keys if name != "reading_time"]
    first_value_exprs = {
        name: f"min_by({name}, arrival_id)"
        for name in df.columns
        if name not in (*keys, "arrival_id")
    }
    if use_window:
        partitioned = (
            range_partition_by_day(df, series_keys)
            if by_day
            else hash_partition_by_day(df, series_keys)
        )
        return _deduplicate_with_window(partitioned, series_keys).select(
            *keys, "arrival_id", *first_value_exprs, "copies"
        )
    aggs = alias_exprs(
        arrival_id="min(arrival_id)", **first_value_exprs, copies="count(*)"
    )
    if not by_day:
        return df.groupBy(*keys).agg(*aggs)
    return (
        range_partition_by_day(df, series_keys)
        .groupBy("day", *keys)
        .agg(*aggs)
        .drop("day")
    )


def _deduplicate_with_window(
    partitioned: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    arrival_window = f"{dedup_window(series_keys)} ORDER BY arrival_id NULLS LAST"
    return partitioned.selectExpr(
        "*",
        f"row_number() OVER ({arrival_window}) AS copy_no",
        f"count(*) OVER ({arrival_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS copies",
    ).filter("copy_no = 1")


def get_inverter_plant_pairs(feed: DataFrame) -> DataFrame:
    """Return each distinct (inverter, plant) pair in the valid generation rows, with its ``first_arrival``."""
    return (
        conform_generation(feed)
        .groupBy("inverter_id", "plant_id")
        .agg(*alias_exprs(first_arrival="min(arrival_id)"))
    )


def build_inverters(pairs: DataFrame) -> DataFrame:
    """Build the inverter dimension, with each inverter's first-seen plant and its plant count."""
    return pairs.groupBy("inverter_id").agg(
        *alias_exprs(plant_id="min_by(plant_id, first_arrival)", n_plants="count(*)")
    )


def build_plants(inverters: DataFrame) -> DataFrame:
    """Build the plant dimension from all plants that have an inverter."""
    return inverters.select("plant_id").distinct()
