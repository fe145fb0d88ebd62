"""Streaming job that maintains one alert per sustained outage."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.times import add_seconds
from heliofleet.operators.outages import INVERTER_KEYS
from heliofleet.operators.readings import join_weather
from heliofleet.scaling.sequences import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    find_runs,
)
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.journal import rewrite
from heliofleet.sources.store import Store, checkpoint_with_days, collect_days
from heliofleet.streaming.runner import start
from heliofleet.tables import INVERTERS, WEATHER, Table

# All outages so far, including short ones, which a late reading can extend. Both tables are partitioned by the day of
# an outage's last reading, so any outage a batch can affect, however long, is in that batch's partitions or later ones.
OUTAGES = Table(
    "outages",
    "day date, plant_id bigint, inverter_id string, first_time timestamp_ntz, last_time timestamp_ntz, "
    "n_readings bigint, earliest array<timestamp_ntz>",
    key=("inverter_id", "first_time"),
    by_day=True,
)
OUTAGE_ALERTS = Table(
    "outage_alerts",
    "day date, plant_id bigint, inverter_id string, start_time timestamp_ntz, alert_time timestamp_ntz, "
    "end_time timestamp_ntz, hours_down double",
    key=("inverter_id", "start_time"),
    by_day=True,
)


def start_outage_alerts(
    generation: DataFrame,
    base: Store,
    store: Store,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``outage_alerts`` in ``store`` from clean generation rows arriving in any order.

    An alert is raised at the reading where an outage reaches ``settings.downtime_hours``. A late reading can extend
    an outage or merge two, in which case their alerts are replaced by a single alert.

    Args:
        base: Store containing the inverter and weather tables.
    """
    step_seconds = settings.cadence_seconds
    min_readings = max(
        math.ceil(settings.downtime_hours * settings.readings_per_hour), 1
    )
    earliest_expr = (
        f"slice(sort_array(flatten(collect_list(earliest))), 1, {min_readings})"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_days = collect_days(batch)
        readings = join_weather(
            batch, base.read(INVERTERS), base.read(WEATHER, batch_days)
        )
        down_readings = readings.filter(solar.is_down(settings)).selectExpr(
            "*", "array(reading_time) AS earliest"
        )
        runs = find_runs(
            down_readings,
            INVERTER_KEYS,
            max_step_seconds=step_seconds,
            totals={"earliest": earliest_expr},
        )
        new_outages, new_days = checkpoint_with_days(
            runs.selectExpr("*", "CAST(last_time AS DATE) AS day")
        )
        if not new_days:
            return
        days = sorted(
            {
                *new_days,
                *collect_days(
                    _filter_nearby_outages(
                        store.read_or_empty(OUTAGES), batch_days, step_seconds
                    )
                ),
            }
        )

        def merge_new_outages(existing: DataFrame) -> DataFrame:
            return _merge_outages(
                existing.unionByName(new_outages), step_seconds, earliest_expr
            )

        days = rewrite(store, OUTAGES, merge_new_outages, days, batch_id)
        alerts = (
            store.read(OUTAGES, days)
            .filter(f"n_readings >= {min_readings}")
            .selectExpr(
                "day",
                *INVERTER_KEYS,
                "first_time AS start_time",
                f"earliest[{min_readings - 1}] AS alert_time",
                f"{add_seconds('last_time', step_seconds)} AS end_time",
                f"{solar.duration_hours('n_readings', settings)} AS hours_down",
            )
        )
        store.replace_days(OUTAGE_ALERTS, alerts, days)

    return start(generation, store, OUTAGE_ALERTS.name, process_batch, every)


def _filter_nearby_outages(
    outages: DataFrame, days: list[date], step_seconds: int
) -> DataFrame:
    """Return the outages that could be affected by a reading in the date range spanned by ``days``."""
    since = add_seconds(f"TIMESTAMP_NTZ'{min(days)}'", -step_seconds)
    until = add_seconds(f"TIMESTAMP_NTZ'{max(days)} 23:59:59'", step_seconds)
    return outages.filter(f"day >= CAST({since} AS DATE) AND first_time <= {until}")


def _merge_outages(
    outages: DataFrame, step_seconds: int, earliest_expr: str
) -> DataFrame:
    """Merge an inverter's outages that overlap or are within ``step_seconds`` of each other."""
    window_spec = "PARTITION BY inverter_id ORDER BY first_time"
    merge_cutoff = add_seconds(
        f"max(last_time) OVER ({window_spec} {PRECEDING_ROWS_FRAME})", step_seconds
    )
    return (
        outages.selectExpr("*", f"if(first_time <= {merge_cutoff}, 0, 1) AS starts")
        .selectExpr(
            "*", f"sum(starts) OVER ({window_spec} {CUMULATIVE_FRAME}) AS outage_no"
        )
        .groupBy(*INVERTER_KEYS, "outage_no")
        .agg(
            *alias_exprs(
                day="CAST(max(last_time) AS DATE)",
                first_time="min(first_time)",
                last_time="max(last_time)",
                n_readings="sum(n_readings)",
                earliest=earliest_expr,
            )
        )
    )
