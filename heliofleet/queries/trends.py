"""Queries for performance trends, peer comparisons and rollups."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators import losses, trends
from heliofleet.plans.fleet import Fleet
from heliofleet.queries.losses import (
    DAILY_ENERGY_SQL,
    DAILY_PERFORMANCE_SQL,
    FLAGGED_DAYS_SQL,
)
from heliofleet.queries.model import SCORE_READINGS_SQL
from heliofleet.settings import DEFAULTS, Settings


def flag_streaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return streaks of consecutive flagged days per inverter."""
    return trends.find_flag_streaks(
        losses.flagged_days(
            Fleet.read(spark, data_dir, settings).daily_ratios, settings
        )
    )


FLAG_STREAKS_SQL = f"""
    SELECT plant_id, inverter_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
           count(*) FILTER (reason = 'downtime') AS downtime_days, sum(lost_kwh) AS lost_kwh
    FROM (
        SELECT *, day - (row_number() OVER (PARTITION BY inverter_id ORDER BY day))::INTEGER AS streak
        FROM ({FLAGGED_DAYS_SQL})
    ) GROUP BY plant_id, inverter_id, streak
"""


def peer_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each inverter's daily performance ratio with the other inverters at its plant."""
    return trends.compare_with_peers(Fleet.read(spark, data_dir, settings).daily_ratios)


PEER_COMPARISON_SQL = f"""
    SELECT day, plant_id, inverter_id, performance_ratio, count(*) OVER peers - 1 AS n_peers,
           rank() OVER (peers ORDER BY performance_ratio DESC) - 1 AS peers_better,
           median(performance_ratio) OVER peers AS plant_median_ratio,
           performance_ratio / nullif(plant_median_ratio, 0) AS relative_ratio
    FROM ({DAILY_PERFORMANCE_SQL}) WHERE performance_ratio IS NOT NULL WINDOW peers AS (PARTITION BY plant_id, day)
"""


def rolling_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each inverter's performance ratio and downtime over a trailing 7-day window."""
    return trends.compute_rolling_performance(
        Fleet.read(spark, data_dir, settings).day_totals
    )


ROLLING_PERFORMANCE_SQL = f"""
    SELECT day, plant_id, inverter_id, count(*) OVER week AS n_days, sum(actual_kwh) OVER week AS actual_kwh_7d,
           sum(expected_kwh) OVER week AS expected_kwh_7d, sum(hours_down) OVER week AS hours_down_7d,
           actual_kwh_7d / nullif(expected_kwh_7d, 0) AS ratio_7d
    FROM ({DAILY_ENERGY_SQL}) WINDOW week AS (PARTITION BY inverter_id ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
"""


def energy_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up energy, performance ratio and availability per plant and fleet-wide, by month and overall."""
    return trends.compute_energy_rollup(
        Fleet.read(spark, data_dir, settings).day_totals
    )


ENERGY_ROLLUP_SQL = f"""
    SELECT ['plant_month', 'plant', 'fleet_month', 'fleet'][grouping(plant_id, month_start) + 1] AS grain,
           plant_id, month_start, count(DISTINCT inverter_id) AS n_inverters, sum(ac_power) / 4 AS actual_kwh,
           sum(expected_ac) / 4 AS expected_kwh, actual_kwh / nullif(expected_kwh, 0) AS performance_ratio,
           count(*) FILTER (status = 'down') / 4 AS hours_down,
           avg(if(status = 'down', 0, 100)) FILTER (irradiation > 0.1) AS availability_pct
    FROM (SELECT *, date_trunc('month', reading_time)::DATE AS month_start FROM ({SCORE_READINGS_SQL}))
    GROUP BY CUBE (plant_id, month_start) HAVING count(*) > 0
"""


def hourly_loss_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each inverter's energy loss by hour of day and cause."""
    fleet = Fleet.read(spark, data_dir, settings).for_single_readings()
    return trends.compute_hourly_loss_profile(fleet.scored_by_day, settings)


HOURLY_LOSS_PROFILE_SQL = f"""
    SELECT plant_id, inverter_id, hour(reading_time)::INTEGER AS hour_of_day, count(*) AS n_readings,
           sum(ac_power) / 4 AS actual_kwh, sum(expected_ac) / 4 AS expected_kwh,
           coalesce(sum(expected_ac) FILTER (status = 'down'), 0) / 4 AS downtime_loss_kwh,
           coalesce(sum(expected_ac - ac_power) FILTER (status <> 'down'), 0) / 4 AS running_loss_kwh
    FROM ({SCORE_READINGS_SQL}) WHERE ac_power + expected_ac IS NOT NULL GROUP BY ALL
"""


def flag_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the flagged day count and energy loss per plant at each candidate flag threshold."""
    return trends.sweep_flag_thresholds(
        Fleet.read(spark, data_dir, settings).daily_ratios, settings
    )


FLAG_THRESHOLD_SWEEP_SQL = f"""
    SELECT plant_id, pct::INTEGER AS threshold_pct, count(*) FILTER (caught) AS flagged_days,
           count(*) FILTER (caught AND hours_down >= 1) AS downtime_days,
           count(DISTINCT inverter_id) FILTER (caught) AS flagged_inverters,
           coalesce(sum(expected_kwh - actual_kwh) FILTER (caught), 0) AS lost_kwh
    FROM (
        SELECT *, round(1000 * performance_ratio) < 10 * pct AS caught
        FROM (SELECT *, unnest(range(50, 100, 5)) AS pct FROM ({DAILY_PERFORMANCE_SQL}))
    ) GROUP BY plant_id, pct
"""
