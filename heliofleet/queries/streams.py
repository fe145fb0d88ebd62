"""Queries that run a streaming job as a backfill over the stored input and return its final output table."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from heliofleet.plans.fleet import Fleet
from heliofleet.queries.feeds import (
    AC_DC_RATIO_SQL,
    CONFORM_GENERATION_SQL,
    CONFORM_WEATHER_SQL,
    DEDUP_GENERATION_SQL,
    DEDUP_WEATHER_SQL,
)
from heliofleet.queries.files import substitute_file_feeds
from heliofleet.queries.outages import NUMBERED_DOWN_READINGS_SQL
from heliofleet.queries.readings import STATUS_SQL
from heliofleet.scaling.checkpoints import create_scratch_folder
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.archive import unpack_files
from heliofleet.sources.store import Store
from heliofleet.streaming import alerts, feeds, files, flags, last_seen
from heliofleet.streaming.runner import BACKFILL_PARTS, backfill
from heliofleet.tables import (
    FLAGGED_DAYS,
    GENERATION,
    GENERATION_FEED,
    PLANT_FILES,
    WEATHER_FEED,
)


def stream_plant_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the plant files as a stream and return the ledger of per-file load statistics."""
    folder = create_scratch_folder(spark)
    store = Store.scratch(spark)
    n_files = unpack_files(Store(spark, data_dir).read(PLANT_FILES), folder)
    files.start_file_loader(
        folder, store, settings, max_files=math.ceil(n_files / BACKFILL_PARTS)
    ).awaitTermination()
    return store.read_or_empty(files.FILE_LEDGER)


FILE_LEDGER_SQL = substitute_file_feeds(f"""
    WITH delivered AS (
        SELECT file_name, 'generation' AS feed, arrival_id, reading_time, inverter_id AS sender,
               dc_power / if(median_ratio < 0.5, 10, 1) AS measure
        FROM (
            SELECT file_name, arrival_id,
                   median({AC_DC_RATIO_SQL}) OVER (PARTITION BY file_name, plant_id) AS median_ratio
            FROM generation_feed
        ) LEFT JOIN ({CONFORM_GENERATION_SQL}) USING (arrival_id)
        UNION ALL
        SELECT file_name, 'weather', arrival_id, reading_time, plant_id::VARCHAR, irradiation
        FROM (SELECT file_name, arrival_id FROM weather_feed) LEFT JOIN ({CONFORM_WEATHER_SQL}) USING (arrival_id)
    )
    SELECT file_name, feed, count(*) AS n_rows, count(*) - count(reading_time) AS rejected_rows,
           count(reading_time) FILTER (NOT is_first) AS repeated_rows,
           count(reading_time) FILTER (is_first) AS loaded_rows,
           min(reading_time) AS first_time, max(reading_time) AS last_time,
           sum(measure) FILTER (is_first) AS measure_sum
    FROM (
        SELECT *, arrival_id = min(arrival_id) OVER (PARTITION BY file_name, reading_time, sender) AS is_first
        FROM delivered
    ) GROUP BY file_name, feed
""")


def stream_dedup_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated generation table incrementally from the raw feed."""
    store = Store.scratch(spark)
    backfill(
        Store(spark, data_dir),
        [GENERATION_FEED],
        partial(feeds.start_clean_generation, store=store),
    )
    return store.read_or_empty(feeds.CLEAN_GENERATION)


CLEAN_GENERATION_SQL = f"SELECT * EXCLUDE (copies) FROM ({DEDUP_GENERATION_SQL})"


def stream_label_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the labelled readings table incrementally from the raw generation and weather feeds."""
    store = Store.scratch(spark)
    job = partial(feeds.start_labelled_readings, store=store, settings=settings)
    backfill(Store(spark, data_dir), [GENERATION_FEED, WEATHER_FEED], job)
    return store.read_or_empty(feeds.LABELLED_READINGS)


LABELLED_FEED_READINGS_SQL = f"""
    SELECT reading_time, plant_id, inverter_id, ac_power, module_temp, irradiation, {STATUS_SQL} AS status
    FROM ({DEDUP_GENERATION_SQL}) JOIN ({DEDUP_WEATHER_SQL}) USING (plant_id, reading_time)
"""


def stream_plant_hourly_energy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate hourly energy per plant incrementally from the raw feed."""
    store = Store.scratch(spark)
    job = partial(feeds.start_hourly_energy, store=store, settings=settings)
    backfill(Store(spark, data_dir), [GENERATION_FEED], job)
    return store.read_or_empty(feeds.HOURLY_ENERGY).drop("day")


PLANT_HOURLY_ENERGY_SQL = f"""
    SELECT plant_id, date_trunc('hour', reading_time) AS hour_start, count(*) AS n_readings,
           count(DISTINCT inverter_id) AS n_inverters, sum(ac_power) / 4 AS actual_kwh, max(ac_power) AS max_ac_kw
    FROM ({DEDUP_GENERATION_SQL}) GROUP BY ALL
"""


def stream_inverter_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each inverter's latest reading and late-arrival metrics incrementally from the raw feed."""
    store = Store.scratch(spark)
    backfill(
        Store(spark, data_dir),
        [GENERATION_FEED],
        partial(last_seen.start_last_seen, store=store),
    )
    return store.read_or_empty(last_seen.INVERTER_STATUS)


INVERTER_STATUS_SQL = f"""
    SELECT inverter_id, first(plant_id ORDER BY reading_time DESC, arrival_id) AS plant_id,
           max(reading_time) AS last_time, first(ac_power ORDER BY reading_time DESC, arrival_id) AS ac_power,
           count(*) AS n_rows, count(*) FILTER (reading_time < newest_so_far) AS late_rows,
           date_diff('second', last_time, max(last_time) OVER ()) / 60 AS silent_minutes
    FROM (
        SELECT *, max(reading_time) OVER (PARTITION BY inverter_id ORDER BY arrival_id) AS newest_so_far
        FROM ({CONFORM_GENERATION_SQL})
    ) GROUP BY inverter_id
"""


def stream_flagged_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update flagged days incrementally from streaming readings, using precomputed capacities."""
    source = Store(spark, data_dir)
    store = Store.scratch(spark)
    capacity = Fleet.of(source, settings).for_single_readings().capacity
    job = partial(
        flags.start_flagged_days,
        base=source,
        capacity=capacity,
        store=store,
        settings=settings,
    )
    backfill(source, [GENERATION], job)
    return store.read_or_empty(FLAGGED_DAYS)


def stream_outage_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream the readings and emit one alert per outage lasting at least an hour."""
    source = Store(spark, data_dir)
    store = Store.scratch(spark)
    backfill(
        source,
        [GENERATION],
        partial(
            alerts.start_outage_alerts, base=source, store=store, settings=settings
        ),
    )
    return store.read_or_empty(alerts.OUTAGE_ALERTS).drop("day")


OUTAGE_ALERTS_SQL = f"""
    SELECT plant_id, inverter_id, min(reading_time) AS start_time,
           list(reading_time ORDER BY reading_time)[4] AS alert_time,
           max(reading_time) + INTERVAL 15 MINUTES AS end_time, count(*) / 4 AS hours_down
    FROM ({NUMBERED_DOWN_READINGS_SQL}) GROUP BY plant_id, inverter_id, episode HAVING count(*) >= 4
"""
