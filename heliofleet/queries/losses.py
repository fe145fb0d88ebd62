"""Queries for performance ratios, flagged days and energy losses."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators import causes, losses, shading
from heliofleet.plans import analysis, views
from heliofleet.plans.fleet import Fleet
from heliofleet.queries.model import PLANT_CAPACITY_SQL, SCORE_READINGS_SQL
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.store import Store

_PERIOD_PERFORMANCE = """
    round(sum(ac_power) / 4) AS actual_kwh, round(sum(expected_ac) / 4) AS expected_kwh,
    round(sum(ac_power) / nullif(sum(expected_ac), 0), 3) AS performance_ratio
"""


def plant_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return actual energy, expected energy and performance ratio per plant."""
    return losses.compute_plant_performance(
        Fleet.read(spark, data_dir, settings).day_totals
    )


PLANT_PERFORMANCE_SQL = f"SELECT plant_id, {_PERIOD_PERFORMANCE} FROM ({SCORE_READINGS_SQL}) GROUP BY plant_id"


def model_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the model job and return capacity, scored row count, energy totals and performance ratio per plant."""
    return analysis.model_performance(
        Store(spark, data_dir), Store.scratch(spark), settings
    )["plant_performance"]


MODEL_PERFORMANCE_SQL = f"""
    SELECT plant_id, capacity_kw, count(*) AS scored_rows, {_PERIOD_PERFORMANCE}
    FROM ({SCORE_READINGS_SQL}) LEFT JOIN ({PLANT_CAPACITY_SQL}) USING (plant_id) GROUP BY plant_id, capacity_kw
"""


def daily_energy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return unrounded actual energy, expected energy and downtime per inverter and day."""
    return losses.daily_energy(Fleet.read(spark, data_dir, settings).day_totals)


DAILY_ENERGY_SQL = f"""
    SELECT reading_time::DATE AS day, plant_id, inverter_id, sum(ac_power) / 4 AS actual_kwh,
           sum(expected_ac) / 4 AS expected_kwh, count(*) FILTER (status = 'down') / 4 AS hours_down
    FROM ({SCORE_READINGS_SQL}) GROUP BY ALL
"""


def daily_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each inverter's daily performance ratio and the plant average for that day."""
    return Fleet.read(spark, data_dir, settings).daily_performance


DAILY_PERFORMANCE_SQL = f"""
    SELECT * EXCLUDE (ratio) REPLACE (round(actual_kwh) AS actual_kwh, round(expected_kwh) AS expected_kwh),
           round(ratio, 3) AS performance_ratio,
           round(avg(ratio) OVER (PARTITION BY plant_id, day), 3) AS plant_avg_ratio
    FROM (SELECT *, actual_kwh / nullif(expected_kwh, 0) AS ratio FROM ({DAILY_ENERGY_SQL}))
"""


def flagged_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return inverter-days below the performance ratio threshold, with the energy loss and likely reason."""
    return Fleet.read(spark, data_dir, settings).flagged_days


FLAGGED_DAYS_SQL = f"""
    SELECT day, plant_id, inverter_id, performance_ratio, plant_avg_ratio, hours_down,
           expected_kwh - actual_kwh AS lost_kwh, if(hours_down >= 1, 'downtime', 'underperforming') AS reason
    FROM ({DAILY_PERFORMANCE_SQL}) WHERE performance_ratio < 0.75
"""


def inverter_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise energy, performance ratio, losses and availability per inverter over the full period."""
    return Fleet.read(spark, data_dir, settings).inverter_summary


INVERTER_SUMMARY_SQL = f"""
    SELECT plant_id, inverter_id, {_PERIOD_PERFORMANCE}, round(sum(expected_ac - ac_power) / 4) AS lost_kwh,
           round(sum(if(status = 'down', expected_ac, 0)) / 4) AS lost_to_downtime_kwh,
           round(avg(if(status = 'down', 0, 100)) FILTER (irradiation > 0.1), 1) AS availability_pct
    FROM ({SCORE_READINGS_SQL}) GROUP BY plant_id, inverter_id
"""


def worst_inverters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten inverters with the lowest performance ratio in the fleet."""
    return losses.get_worst_inverters(
        Fleet.read(spark, data_dir, settings).inverter_summary
    )


WORST_RATIO_FIRST_SQL = "ORDER BY performance_ratio NULLS FIRST, inverter_id"
WORST_INVERTERS_SQL = (
    f"SELECT * FROM ({INVERTER_SUMMARY_SQL}) {WORST_RATIO_FIRST_SQL} LIMIT 10"
)


def lowest_inverters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return actual and expected energy for the five inverters with the lowest performance ratio in the fleet."""
    return losses.get_worst_inverter_energies(
        Fleet.read(spark, data_dir, settings).day_totals
    )


LOWEST_INVERTERS_SQL = f"""
    SELECT plant_id, inverter_id, actual_kwh, expected_kwh, performance_ratio
    FROM ({INVERTER_SUMMARY_SQL}) {WORST_RATIO_FIRST_SQL} LIMIT 5
"""


def loss_by_plant(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return energy loss per plant and the percentage caused by downtime."""
    return losses.loss_by_plant(Fleet.read(spark, data_dir, settings).inverter_summary)


def flag_issues(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the model job and then the flagging job on its output, and return the loss report."""
    input_store = Store(spark, data_dir)
    output_store = Store.scratch(spark)
    analysis.store_expected_power(input_store, output_store, settings)
    return analysis.flag_issues(input_store, output_store, settings)["loss_by_plant"]


LOSS_BY_PLANT_SQL = f"""
    SELECT *, round(100 * lost_to_downtime_kwh / nullif(lost_kwh, 0), 1) AS pct_from_downtime
    FROM (SELECT plant_id, sum(COLUMNS('^lost_')) FROM ({INVERTER_SUMMARY_SQL}) GROUP BY plant_id)
"""


def flags_by_reason(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate flagged day counts and energy loss by plant and reason."""
    return losses.aggregate_flags_by_reason(
        losses.flagged_days(
            Fleet.read(spark, data_dir, settings).daily_ratios, settings
        )
    )


FLAGS_BY_REASON_SQL = f"""
    SELECT plant_id, reason, count(*) AS flagged_days, sum(lost_kwh) AS lost_kwh FROM ({FLAGGED_DAYS_SQL}) GROUP BY ALL
"""


def worst_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten flagged inverter-days with the largest energy loss in the fleet."""
    return losses.get_worst_days(Fleet.read(spark, data_dir, settings).flagged_days)


LARGEST_LOSS_FIRST_SQL = "ORDER BY lost_kwh DESC, day, inverter_id"
WORST_DAYS_SQL = f"SELECT * FROM ({FLAGGED_DAYS_SQL}) {LARGEST_LOSS_FIRST_SQL} LIMIT 10"


def fleet_findings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise performance, losses, availability, flagged days and the worst inverter per plant."""
    return losses.fleet_findings(
        Fleet.read(spark, data_dir, settings).day_totals, settings
    )


FLEET_FINDINGS_SQL = f"""
    SELECT plant_id, n_inverters, performance_ratio, lost_kwh, pct_from_downtime, avg_availability_pct,
           coalesce(n_flags, 0) AS flagged_days, worst_inverter_id, worst_ratio
    FROM (
        SELECT plant_id, count(*) AS n_inverters, avg(availability_pct) AS avg_availability_pct,
               first(inverter_id {WORST_RATIO_FIRST_SQL}) AS worst_inverter_id,
               first(performance_ratio {WORST_RATIO_FIRST_SQL}) AS worst_ratio
        FROM ({INVERTER_SUMMARY_SQL}) GROUP BY plant_id
    )
    JOIN ({PLANT_PERFORMANCE_SQL}) USING (plant_id)
    JOIN ({LOSS_BY_PLANT_SQL}) USING (plant_id)
    LEFT JOIN (SELECT plant_id, count(*) AS n_flags FROM ({FLAGGED_DAYS_SQL}) GROUP BY ALL) USING (plant_id)
"""


def inverter_clipping(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return inverters with clipped output, along with their power limit and clipping loss."""
    return causes.inverter_clipping(Fleet.read(spark, data_dir, settings).loss_causes)


_RATED_READINGS = f"""
    SELECT * FROM ({SCORE_READINGS_SQL})
    WHERE ac_power IS NOT NULL AND expected_ac > 0 AND module_temp BETWEEN -50 AND 100
"""
INVERTER_CLIPPING_SQL = f"""
    WITH rated AS (
        SELECT *, reading_time::DATE AS day,
               count(*) OVER three = 3 AND ac_power > 0 AND min(ac_power) OVER three >= 0.999 * max(ac_power) OVER three
                   AND min(expected_ac) OVER three <= 0.99 * max(expected_ac) OVER three AS is_plateau
        FROM ({_RATED_READINGS})
        WINDOW three AS (PARTITION BY inverter_id, reading_time::DATE ORDER BY reading_time ROWS 2 PRECEDING)
    ),
    days AS (
        SELECT inverter_id, max(ac_power, 2)[2] AS second, list(ac_power) FILTER (is_plateau) AS plateaus,
               if(list_max(plateaus) >= 0.999 * second, list_max(plateaus), NULL) AS flat_top
        FROM rated GROUP BY inverter_id, day
    ),
    ceilings AS (
        SELECT inverter_id, ceiling_kw
        FROM (
            SELECT *, quantile_disc(flat_top, 0.5) OVER (PARTITION BY inverter_id) AS ceiling_kw,
                   coalesce(abs(flat_top - ceiling_kw) <= 0.001 * ceiling_kw, false) AS shows,
                   len([kw FOR kw IN plateaus IF flat_top - kw <= 0.001 * flat_top]) AS n_plateaus
            FROM days
        )
        WHERE second >= 0.998 * ceiling_kw
        GROUP BY ALL HAVING avg(shows::INT) >= 0.25 AND sum(n_plateaus) FILTER (shows) > 1
    ),
    limited AS (
        SELECT *, abs(ac_power - ceiling_kw) <= 0.001 * ceiling_kw AS clipped,
               ac_power > ceiling_kw / 2 AND ac_power < 0.999 * ceiling_kw AS free
        FROM rated JOIN ceilings USING (inverter_id)
    ),
    ratios AS (
        SELECT inverter_id, day, coalesce(
            sum(ac_power) FILTER (free) / sum(expected_ac) FILTER (free), max(ac_power / expected_ac) FILTER (clipped)
        ) AS ratio FROM limited GROUP BY ALL
    )
    SELECT plant_id, inverter_id, ceiling_kw, count(*) / 4 AS hours_clipped,
           sum(greatest(ratio * expected_ac - ac_power, 0)) / 4 AS clipping_kwh
    FROM limited JOIN ratios USING (inverter_id, day) WHERE clipped GROUP BY ALL
"""


def plant_loss_waterfall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each plant's energy at rated temperature, its heat, downtime, clipping and other losses, and output."""
    return causes.plant_loss_waterfall(
        Fleet.read(spark, data_dir, settings).loss_causes
    )


PLANT_LOSS_WATERFALL_SQL = f"""
    SELECT plant_id, sum(capacity_kw * irradiation) / 4 AS rated_kwh, rated_kwh - sum(expected_ac) / 4 AS heat_kwh,
           coalesce(sum(expected_ac) FILTER (status = 'down') / 4, 0) AS downtime_kwh, coalesce(cut, 0) AS clipping_kwh,
           sum(if(status = 'down', 0, expected_ac - ac_power)) / 4 - clipping_kwh AS other_kwh,
           sum(ac_power) / 4 AS actual_kwh
    FROM ({_RATED_READINGS}) JOIN ({PLANT_CAPACITY_SQL}) USING (plant_id)
    LEFT JOIN (SELECT plant_id, sum(clipping_kwh) AS cut FROM ({INVERTER_CLIPPING_SQL}) GROUP BY ALL) USING (plant_id)
    GROUP BY plant_id, cut
"""


def inverter_shading(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each inverter's shaded hours (output consistently below its daily baseline) and shading loss."""
    fleet = Fleet.read(spark, data_dir, settings).for_single_readings()
    return shading.detect_inverter_shading(fleet.scored_by_day, settings)


INVERTER_SHADING_SQL = f"""
    WITH shares AS (
        SELECT *, reading_time::DATE AS day, hour(reading_time)::INT AS hour,
               median(ac_power / expected_ac) OVER (PARTITION BY inverter_id, reading_time::DATE) AS level,
               ac_power / expected_ac / level AS share
        FROM ({SCORE_READINGS_SQL}) WHERE irradiation > 0.1 AND ac_power > 0 AND expected_ac > 0
    ),
    shaded AS (
        SELECT inverter_id, hour, hour - rank() OVER (PARTITION BY inverter_id ORDER BY hour) AS run
        FROM shares GROUP BY inverter_id, hour HAVING count(DISTINCT day) >= 5 AND median(share) < 0.75
    )
    SELECT plant_id, inverter_id, min(hour) AS first_hour, max(hour) AS last_hour, count(DISTINCT day) AS n_days,
           median(share) AS median_share, sum(level * expected_ac - ac_power) / 4 AS shade_kwh
    FROM shares JOIN shaded USING (inverter_id, hour) GROUP BY plant_id, inverter_id, run
"""

_INVERTERS_FLAGGED_FOR = """
    SELECT f.plant_id, f.inverter_id, count(*) AS flagged_days, min(f.day) AS first_day, max(f.day) AS last_day,
           sum(f.lost_kwh) AS lost_kwh, s.availability_pct
    FROM flagged_days f JOIN inverter_summary s ON s.inverter_id = f.inverter_id
    WHERE f.reason = :reason AND f.plant_id IN (SELECT plant_id FROM plants)
    GROUP BY f.plant_id, f.inverter_id, s.availability_pct
"""


def query_views(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Register the SQL views and query them for inverters flagged for downtime at known plants."""
    views.register_views(Store(spark, data_dir), settings)
    return views.run_query(spark, _INVERTERS_FLAGGED_FOR, {"reason": "downtime"})


INVERTERS_WITH_DOWNTIME_SQL = f"""
    WITH flagged_days AS ({FLAGGED_DAYS_SQL}), inverter_summary AS ({INVERTER_SUMMARY_SQL})
    {_INVERTERS_FLAGGED_FOR.replace(":reason", "'downtime'")}
"""
