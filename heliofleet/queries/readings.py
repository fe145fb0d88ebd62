"""Queries on the base tables: row counts, key audits, joins and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators import audits, quality, readings
from heliofleet.plans import analysis
from heliofleet.plans.fleet import Fleet
from heliofleet.plans.load import count_base_table_rows
from heliofleet.scaling.checkpoints import checkpoint
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.store import Store
from heliofleet.tables import BASE_TABLES, GENERATION, INVERTERS


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each base table."""
    return count_base_table_rows(Store(spark, data_dir))


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS n_rows FROM {table.name}"
    for table in BASE_TABLES
)


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each base table for duplicate and null keys."""
    store = Store(spark, data_dir)
    return audits.audit_keys({table: store.read(table) for table in BASE_TABLES})


AUDIT_CONSTRAINTS_SQL = """
    WITH counts AS (
        SELECT 'plants' AS table_name, count(*) FILTER (plant_id IS NULL) AS null_key,
               count(*) - count(DISTINCT [plant_id]) AS repeated_key FROM plants
        UNION ALL SELECT 'inverters', count(*) FILTER (inverter_id IS NULL OR plant_id IS NULL),
               count(*) - count(DISTINCT [inverter_id]) FROM inverters
        UNION ALL SELECT 'generation', count(*) FILTER (reading_time IS NULL OR inverter_id IS NULL),
               count(*) - count(DISTINCT (reading_time, inverter_id)) FROM generation
        UNION ALL SELECT 'weather', count(*) FILTER (reading_time IS NULL OR plant_id IS NULL),
               count(*) - count(DISTINCT (reading_time, plant_id)) FROM weather
    )
    SELECT *, violations > 0 AS blocking FROM counts UNPIVOT (violations FOR rule IN (null_key, repeated_key))
"""


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plant and inverter foreign keys that have no matching parent row."""
    store = Store(spark, data_dir)
    return audits.audit_orphans(*(store.read(table) for table in BASE_TABLES))


AUDIT_ORPHANS_SQL = """
    SELECT 'inverter_without_plant' AS rule, plant_id::VARCHAR AS missing_id, count(*) AS n_rows
    FROM inverters ANTI JOIN plants USING (plant_id) GROUP BY plant_id
    UNION ALL
    SELECT 'generation_without_inverter', inverter_id, count(*)
    FROM generation ANTI JOIN inverters USING (inverter_id) GROUP BY inverter_id
    UNION ALL
    SELECT 'weather_without_plant', plant_id::VARCHAR, count(*)
    FROM weather ANTI JOIN plants USING (plant_id) GROUP BY plant_id
"""


def join_weather(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join power readings from known inverters with weather on plant ID and reading time."""
    fleet = Fleet.read(spark, data_dir, settings)
    return readings.join_weather(fleet.generation, fleet.inverters, fleet.weather)


JOIN_WEATHER_SQL = """
    SELECT reading_time, plant_id, inverter_id, dc_power, ac_power, daily_yield, ambient_temp, module_temp, irradiation
    FROM generation JOIN inverters USING (inverter_id) JOIN weather USING (plant_id, reading_time)
"""


def label_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return readings joined with weather and labelled ``down``, ``suspect`` or ``ok``."""
    return Fleet.read(spark, data_dir, settings).readings


STATUS_SQL = "if(irradiation > 0.1 AND ac_power = 0, 'down', if(irradiation = 0 AND ac_power > 0, 'suspect', 'ok'))"
LABEL_READINGS_SQL = f"SELECT *, {STATUS_SQL} AS status FROM ({JOIN_WEATHER_SQL})"


def daylight_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sample five daylight readings per plant to spot-check a load."""
    return readings.sample_daylight_readings(
        Fleet.read(spark, data_dir, settings).readings
    )


def check_completeness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five inverters with the most missing readings."""
    return quality.check_completeness(
        checkpoint(_load_power_stats(spark, data_dir)), settings
    )


CHECK_COMPLETENESS_SQL = """
    SELECT plant_id, inverter_id, actual, round(slots)::BIGINT AS expected,
           round(100 * actual / slots, 1) AS pct_complete
    FROM (
        SELECT inverter_id, count(*) AS actual,
               (SELECT date_diff('second', min(reading_time), max(reading_time)) / 900 + 1 FROM generation) AS slots
        FROM generation GROUP BY inverter_id
    ) JOIN inverters USING (inverter_id)
    ORDER BY pct_complete, inverter_id LIMIT 5
"""


def check_ac_dc_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's mean AC/DC power ratio, which should be slightly below 1."""
    return quality.check_ac_dc_ratio(_load_power_stats(spark, data_dir))


CHECK_AC_DC_RATIO_SQL = """
    SELECT plant_id, round(avg(ac_power / dc_power), 3) AS avg_ac_dc_ratio
    FROM generation JOIN inverters USING (inverter_id) WHERE dc_power > 0 GROUP BY plant_id
"""


def check_outages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five inverters with the most zero-power readings during sunlit hours."""
    fleet = Fleet.read(spark, data_dir, settings)
    return quality.check_outages(
        quality.count_readings_with_status(fleet.readings, "down", settings), settings
    )


CHECK_OUTAGES_SQL = f"""
    SELECT plant_id, inverter_id, count(*) AS zero_readings, round(zero_readings / 4, 1) AS hours_down
    FROM ({LABEL_READINGS_SQL}) WHERE status = 'down'
    GROUP BY plant_id, inverter_id ORDER BY zero_readings DESC, inverter_id LIMIT 5
"""


def check_night_power(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count readings with positive power and zero irradiation per plant."""
    fleet = Fleet.read(spark, data_dir, settings)
    return quality.check_night_power(
        quality.count_readings_with_status(fleet.readings, "suspect", settings)
    )


CHECK_NIGHT_POWER_SQL = f"""
    SELECT plant_id, count(*) AS night_power_readings FROM ({LABEL_READINGS_SQL}) WHERE status = 'suspect' GROUP BY ALL
"""


def check_missing_weather(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count power readings with no matching weather reading per plant."""
    return quality.check_missing_weather(
        _load_inverter_stats(spark, data_dir, settings)
    )


CHECK_MISSING_WEATHER_SQL = """
    SELECT plant_id, count(*) AS readings_without_weather
    FROM generation JOIN inverters USING (inverter_id) ANTI JOIN weather USING (plant_id, reading_time) GROUP BY ALL
"""


def check_status_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count readings by plant and status."""
    return quality.check_status_counts(_load_inverter_stats(spark, data_dir, settings))


CHECK_STATUS_COUNTS_SQL = f"SELECT plant_id, status, count(*) AS readings FROM ({LABEL_READINGS_SQL}) GROUP BY ALL"


def quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the data quality job and return the findings of all six checks in one table."""
    return analysis.check_quality(
        Store(spark, data_dir), Store.scratch(spark), settings
    )["quality_findings"]


QUALITY_REPORT_SQL = f"""
    SELECT 'completeness' AS check_name, plant_id, inverter_id AS subject, pct_complete AS check_value
    FROM ({CHECK_COMPLETENESS_SQL})
    UNION ALL SELECT 'ac_dc_ratio', plant_id, '', avg_ac_dc_ratio FROM ({CHECK_AC_DC_RATIO_SQL})
    UNION ALL SELECT 'outages', plant_id, inverter_id, hours_down FROM ({CHECK_OUTAGES_SQL})
    UNION ALL SELECT 'night_power', plant_id, '', night_power_readings FROM ({CHECK_NIGHT_POWER_SQL})
    UNION ALL SELECT 'missing_weather', plant_id, '', readings_without_weather FROM ({CHECK_MISSING_WEATHER_SQL})
    UNION ALL SELECT 'status_counts', plant_id, status, readings FROM ({CHECK_STATUS_COUNTS_SQL})
"""


def _load_power_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(spark, data_dir)
    return quality.compute_power_stats(store.read(GENERATION), store.read(INVERTERS))


def _load_inverter_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    fleet = Fleet.read(spark, data_dir, settings)
    return quality.compute_inverter_stats(
        fleet.generation, fleet.inverters, fleet.weather, settings
    )
