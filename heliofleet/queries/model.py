"""Queries for capacity estimates and expected power."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators import cleaning, model, recalibration, sketches
from heliofleet.operators.readings import combine_feeds
from heliofleet.plans.fleet import Fleet
from heliofleet.queries.feeds import DEDUP_GENERATION_SQL, DEDUP_WEATHER_SQL, read_feeds
from heliofleet.queries.readings import LABEL_READINGS_SQL, STATUS_SQL
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.tables import PERFORMANCE

UNIT_OUTPUT_SQL = "(irradiation * (1 - 0.004::DOUBLE * (module_temp - 25)))"


def implied_capacity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the implied capacity of each calibration reading."""
    calibration = model.compute_implied_capacity(
        Fleet.read(spark, data_dir, settings).readings, settings
    )
    return calibration.select("reading_time", "plant_id", "inverter_id", "implied_kw")


IS_CALIBRATION_SQL = f"status = 'ok' AND irradiation > 0.6 AND ac_power IS NOT NULL AND {UNIT_OUTPUT_SQL} <> 0"
IMPLIED_CAPACITY_SQL = f"""
    SELECT reading_time, plant_id, inverter_id, ac_power / {UNIT_OUTPUT_SQL} AS implied_kw
    FROM ({LABEL_READINGS_SQL}) WHERE {IS_CALIBRATION_SQL}
"""


def plant_capacity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each plant's per-inverter capacity as an upper quantile of implied capacity at high irradiation."""
    return model.estimate_plant_capacity(
        Fleet.read(spark, data_dir, settings).readings, settings
    )


PLANT_CAPACITY_SQL = f"""
    SELECT plant_id, count(*) AS n_readings, quantile_cont(implied_kw, 0.9) AS capacity_kw
    FROM ({IMPLIED_CAPACITY_SQL}) GROUP BY plant_id
"""


def approx_plant_capacity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each plant's capacity with a single-pass quantile sketch."""
    return sketches.approx_plant_capacity(
        Fleet.read(spark, data_dir, settings).readings, settings
    )


def inverter_capacity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each inverter's capacity and compare it with the plant-level estimate."""
    return model.inverter_capacity(
        Fleet.read(spark, data_dir, settings).readings, settings
    )


INVERTER_CAPACITY_SQL = f"""
    SELECT own.*, pooled.capacity_kw AS plant_capacity_kw,
           own.capacity_kw / nullif(pooled.capacity_kw, 0) AS relative_capacity
    FROM (
        SELECT plant_id, inverter_id, count(*) AS n_readings, quantile_cont(implied_kw, 0.9) AS capacity_kw
        FROM ({IMPLIED_CAPACITY_SQL}) GROUP BY ALL
    ) own JOIN ({PLANT_CAPACITY_SQL}) pooled USING (plant_id)
"""


def refit_capacity_without_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refit each plant's capacity until convergence, excluding flagged days to avoid a downward bias."""
    return recalibration.refit_capacity_without_flags(
        Fleet.read(spark, data_dir, settings).day_sums, settings
    )


def score_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return expected and actual power for every daylight reading."""
    fleet = Fleet.read(spark, data_dir, settings).for_single_readings()
    return fleet.scored.selectExpr(
        "reading_time",
        "plant_id",
        "inverter_id",
        "ac_power",
        "module_temp",
        "irradiation",
        "status",
        "expected_ac",
    )


SCORE_READINGS_SQL = f"""
    SELECT reading_time, plant_id, inverter_id, ac_power, module_temp, irradiation, status,
           capacity_kw * {UNIT_OUTPUT_SQL} AS expected_ac
    FROM ({LABEL_READINGS_SQL}) LEFT JOIN ({PLANT_CAPACITY_SQL}) USING (plant_id) WHERE irradiation > 0
"""


def expected_power(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return expected power for every daylight reading, using the ``performance`` table schema."""
    fleet = Fleet.read(spark, data_dir, settings).for_single_readings()
    return fleet.scored.selectExpr(*PERFORMANCE.columns)


EXPECTED_POWER_SQL = (
    f"SELECT reading_time, inverter_id, expected_ac FROM ({SCORE_READINGS_SQL})"
)


def approx_ratio_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return approximate quantiles of per-reading performance ratios, per plant and fleet-wide."""
    fleet = Fleet.read(spark, data_dir, settings).for_single_readings()
    return sketches.approx_ratio_quantiles(fleet.scored, settings)


def score_feed_with_stored_capacity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily energy totals for new feed readings using capacities fitted on historical data."""
    generation_feed, weather_feed = read_feeds(spark, data_dir)
    generation = cleaning.dedup_generation(generation_feed, by_day=True)
    readings = combine_feeds(
        generation, cleaning.dedup_weather(weather_feed, by_day=True), settings
    )
    return model.score_with_stored_capacity(
        readings, plant_capacity(spark, data_dir, settings), settings
    )


SCORE_FEED_WITH_STORED_CAPACITY_SQL = f"""
    WITH pairs AS (
        SELECT reading_time, plant_id, inverter_id, ac_power, module_temp, irradiation, {STATUS_SQL} AS status
        FROM ({DEDUP_GENERATION_SQL}) JOIN ({DEDUP_WEATHER_SQL}) USING (plant_id, reading_time)
    ),
    capacities AS (
        SELECT * FROM (
            SELECT plant_id, 'stored' AS source, capacity_kw FROM ({PLANT_CAPACITY_SQL})
            UNION ALL
            SELECT plant_id, 'feed', quantile_cont(ac_power / {UNIT_OUTPUT_SQL}, 0.9)
            FROM pairs WHERE {IS_CALIBRATION_SQL} GROUP BY plant_id
        ) QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY source = 'feed') = 1
    )
    SELECT reading_time::DATE AS day, plant_id, inverter_id, coalesce(source, 'none') AS capacity_source, capacity_kw,
           sum(ac_power) / 4 AS actual_kwh, sum(capacity_kw * {UNIT_OUTPUT_SQL}) / 4 AS expected_kwh,
           count(*) FILTER (status = 'down') / 4 AS hours_down
    FROM pairs LEFT JOIN capacities USING (plant_id) WHERE irradiation > 0 GROUP BY ALL
"""
