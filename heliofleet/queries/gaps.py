"""Queries for missing, stuck and inconsistent telemetry."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators import gaps, reconciliation
from heliofleet.plans.fleet import Fleet
from heliofleet.queries.model import PLANT_CAPACITY_SQL, UNIT_OUTPUT_SQL
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.store import Store
from heliofleet.tables import GENERATION, INVERTERS, WEATHER


def logger_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gaps in each inverter's readings and count the inverters in the same plant that share each gap."""
    store = Store(spark, data_dir)
    return gaps.find_logger_gaps(
        store.read(GENERATION), store.read(INVERTERS), settings
    )


LOGGER_GAPS_SQL = """
    SELECT *, date_diff('second', last_seen, next_seen) // 900 - 1 AS missing_slots,
           count(*) OVER (PARTITION BY plant_id, last_seen, next_seen) AS inverters_sharing
    FROM (
        SELECT plant_id, inverter_id, reading_time AS last_seen,
               lead(reading_time) OVER (PARTITION BY inverter_id ORDER BY reading_time) AS next_seen
        FROM generation JOIN inverters USING (inverter_id)
    ) WHERE next_seen - last_seen >= INTERVAL 30 MINUTES
"""


def diagnose_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Use the lifetime yield counter to determine whether each inverter kept producing during its data gaps."""
    fleet = Fleet.read(spark, data_dir, settings).for_single_readings()
    return gaps.diagnose_gaps(
        fleet.generation, fleet.inverters, fleet.weather, fleet.capacity, settings
    )


DIAGNOSE_GAPS_SQL = f"""
    SELECT g.plant_id, g.inverter_id, last_seen, next_seen,
           if(b.total_yield >= a.total_yield, b.total_yield - a.total_yield, NULL) AS counter_kwh,
           count(w.reading_time) AS weather_slots,
           capacity_kw * coalesce(sum({UNIT_OUTPUT_SQL}) FILTER (irradiation > 0), 0) / 4 AS expected_kwh,
           CASE WHEN counter_kwh + expected_kwh IS NULL OR 10 * weather_slots < 9 * (missing_slots + 1) THEN 'unknown'
                WHEN max(irradiation) <= 0.1 THEN 'dark'
                WHEN counter_kwh >= 0.75 * expected_kwh THEN 'logger_only' ELSE 'shortfall' END AS verdict
    FROM ({LOGGER_GAPS_SQL}) g
    JOIN generation a ON a.inverter_id = g.inverter_id AND a.reading_time = last_seen
    JOIN generation b ON b.inverter_id = g.inverter_id AND b.reading_time = next_seen
    LEFT JOIN ({PLANT_CAPACITY_SQL}) c ON c.plant_id = g.plant_id
    LEFT JOIN (SELECT * FROM weather WHERE irradiation IS NOT NULL AND module_temp IS NOT NULL) w
        ON w.plant_id = g.plant_id AND w.reading_time > last_seen AND w.reading_time <= next_seen
    GROUP BY g.plant_id, g.inverter_id, last_seen, next_seen, missing_slots, a.total_yield, b.total_yield, capacity_kw
"""


def unreported_energy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the expected energy for each inverter's missing readings."""
    fleet = Fleet.read(spark, data_dir, settings)
    return gaps.estimate_unreported_energy(
        fleet.day_sums, fleet.capacity, fleet.inverters, fleet.weather, settings
    )


UNREPORTED_ENERGY_SQL = f"""
    SELECT i.plant_id, i.inverter_id, count(w.reading_time) AS daylight_slots,
           count(w.reading_time) - count(g.reading_time) AS missing_slots,
           capacity_kw * coalesce(sum({UNIT_OUTPUT_SQL}) FILTER (g.reading_time IS NULL), 0) / 4 AS unreported_kwh
    FROM inverters i
    LEFT JOIN ({PLANT_CAPACITY_SQL}) c ON c.plant_id = i.plant_id
    LEFT JOIN (SELECT * FROM weather WHERE irradiation > 0) w ON w.plant_id = i.plant_id
    LEFT JOIN generation g ON g.inverter_id = i.inverter_id AND g.reading_time = w.reading_time
    GROUP BY i.plant_id, i.inverter_id, capacity_kw
"""


def interpolate_missing_weather(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Interpolate weather for generation readings that have no weather row at the same timestamp."""
    fleet = Fleet.read(spark, data_dir, settings)
    return gaps.interpolate_missing_weather(
        fleet.generation, fleet.inverters, fleet.weather
    )


INTERPOLATE_MISSING_WEATHER_SQL = """
    WITH missing AS (
        SELECT plant_id, reading_time, count(*) AS n_readings
        FROM generation JOIN inverters USING (inverter_id) ANTI JOIN weather USING (plant_id, reading_time) GROUP BY ALL
    ),
    anchors AS (SELECT * FROM weather WHERE irradiation IS NOT NULL AND module_temp IS NOT NULL)
    SELECT * EXCLUDE (span, weight) FROM (
        SELECT m.*, b.reading_time AS before_time, a.reading_time AS after_time,
               date_diff('second', before_time, after_time) AS span,
               CASE WHEN span <= 3600 THEN date_diff('second', before_time, m.reading_time) / span END AS weight,
               (1 - weight) * b.irradiation + weight * a.irradiation AS irradiation,
               (1 - weight) * b.module_temp + weight * a.module_temp AS module_temp
        FROM missing m
        ASOF LEFT JOIN anchors b ON b.plant_id = m.plant_id AND m.reading_time > b.reading_time
        ASOF LEFT JOIN anchors a ON a.plant_id = m.plant_id AND m.reading_time < a.reading_time
    )
"""


def stuck_weather_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a weather sensor was stuck at a constant value."""
    return gaps.stuck_weather_sensors(Store(spark, data_dir).read(WEATHER))


STUCK_WEATHER_SENSORS_SQL = """
    SELECT plant_id, sensor, min(reading_time) AS first_time, max(reading_time) AS last_time, count(*) AS n_readings,
           stuck_value
    FROM (
        SELECT *, row_number() OVER (PARTITION BY plant_id, sensor ORDER BY reading_time)
                  - row_number() OVER (PARTITION BY plant_id, sensor, stuck_value ORDER BY reading_time) AS run
        FROM weather UNPIVOT INCLUDE NULLS (stuck_value FOR sensor IN (ambient_temp, module_temp, irradiation))
    )
    WHERE stuck_value IS NOT NULL AND (sensor <> 'irradiation' OR stuck_value <> 0)
    GROUP BY plant_id, sensor, stuck_value, run HAVING count(*) >= 8
"""


def reconcile_yield_counters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare energy derived from AC power with the yield counters per inverter-day, and count counter resets."""
    return reconciliation.reconcile_yield_counters(
        Store(spark, data_dir).read(GENERATION), settings
    )


RECONCILE_YIELD_COUNTERS_SQL = """
    SELECT inverter_id, reading_time::DATE AS day, sum(ac_power) / 4 AS power_kwh,
           arg_max(daily_yield, reading_time) AS daily_counter_kwh, sum(if(step < 0, 0, step)) AS total_counter_kwh,
           count(*) FILTER (step < 0) AS counter_resets
    FROM (
        SELECT *,
               total_yield - lag(total_yield IGNORE NULLS) OVER (PARTITION BY inverter_id ORDER BY reading_time) AS step
        FROM generation
    ) GROUP BY ALL
"""
