"""Reconcile energy data between sources: feed against store, and power readings against yield counters."""

from pyspark.sql import DataFrame

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.times import DAY
from heliofleet.scaling.sequences import PRECEDING_ROWS_FRAME
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.tables import GENERATION


def reconcile_feed_with_store(
    feed: DataFrame, stored: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count matching, differing and unmatched rows per inverter-day found in both the deduplicated feed and store."""
    join_keys = list(GENERATION.key)
    in_both = "in_feed AND in_store"
    return (
        feed.selectExpr(*join_keys, "ac_power AS feed_ac", "true AS in_feed")
        .join(
            stored.selectExpr(*join_keys, "ac_power AS stored_ac", "true AS in_store"),
            join_keys,
            "full",
        )
        .groupBy("inverter_id", *alias_exprs(day=DAY))
        .agg(
            *alias_exprs(
                matching=f"count_if({in_both} AND feed_ac <=> stored_ac)",
                differing=f"count_if({in_both} AND NOT feed_ac <=> stored_ac)",
                only_stored="count_if(in_feed IS NULL)",
                only_feed="count_if(in_store IS NULL)",
                ac_change_kwh=solar.energy_kwh(
                    "coalesce(sum(feed_ac - stored_ac), 0)", settings
                ),
            )
        )
        .filter("matching + differing + least(only_stored, only_feed) > 0")
    )


def reconcile_yield_counters(
    generation: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare power-derived energy with both yield counters per inverter-day, and count lifetime counter resets.

    Counter deltas are computed within each day first. Deltas across day boundaries are then added from the daily
    aggregates, which avoids sorting an inverter's full reading history in one task.
    """
    intraday_window = (
        f"PARTITION BY inverter_id, day ORDER BY reading_time {PRECEDING_ROWS_FRAME}"
    )
    prior_days_window = f"PARTITION BY inverter_id ORDER BY day {PRECEDING_ROWS_FRAME}"

    def build_value_time_args(counter_col: str) -> str:
        return f"{counter_col}, if({counter_col} IS NULL, NULL, reading_time)"

    return (
        generation.selectExpr("*", f"{DAY} AS day")
        .selectExpr(
            "*",
            f"total_yield - last(total_yield, true) OVER ({intraday_window}) AS step",
        )
        .groupBy("inverter_id", "day")
        .agg(
            *alias_exprs(
                power_kwh=solar.energy_kwh("sum(ac_power)", settings),
                daily_counter_kwh=f"max_by({build_value_time_args('daily_yield')})",
                opening=f"min_by({build_value_time_args('total_yield')})",
                closing=f"max_by({build_value_time_args('total_yield')})",
                gain="sum(if(step < 0, 0, step))",
                resets="count_if(step < 0)",
            )
        )
        .selectExpr(
            "*", f"opening - last(closing, true) OVER ({prior_days_window}) AS step"
        )
        .selectExpr(
            "inverter_id",
            "day",
            "power_kwh",
            "daily_counter_kwh",
            "if(step IS NULL, gain, coalesce(gain, 0) + greatest(step, 0)) AS total_counter_kwh",
            "resets + if(step < 0, 1, 0) AS counter_resets",
        )
    )
