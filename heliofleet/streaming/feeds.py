"""Streaming jobs that turn the raw feeds into clean rows, labelled readings and hourly production.

Each feed must arrive in ``arrival_id`` order across micro-batches. Each job needs its own store.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.frames import union_all
from heliofleet.functions.times import DAY, truncate_to_hour
from heliofleet.operators import cleaning
from heliofleet.operators.readings import PLANT_DAY_KEYS, PLANT_TIME_KEYS, combine_feeds
from heliofleet.scaling.checkpoints import scratch_table
from heliofleet.scaling.concurrency import run_concurrently
from heliofleet.scaling.joins import join_lookup
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.journal import insert_new, upsert
from heliofleet.sources.store import Store, stage_table_with_days
from heliofleet.streaming.runner import start
from heliofleet.tables import (
    GENERATION,
    POWER_MEASURES,
    QUARANTINE,
    WEATHER,
    WEATHER_MEASURES,
    Table,
)

CLEAN_GENERATION = Table(
    "clean_generation",
    f"reading_time timestamp_ntz, inverter_id string, arrival_id bigint, plant_id bigint, {POWER_MEASURES}",
    key=GENERATION.key,
    by_day=True,
    ordered_by="inverter_id",
)
CLEAN_WEATHER = Table(
    "clean_weather",
    f"reading_time timestamp_ntz, plant_id bigint, arrival_id bigint, {WEATHER_MEASURES}",
    key=WEATHER.key,
    by_day=True,
    ordered_by="plant_id",
)
LABELLED_READINGS = Table(
    "labelled_readings",
    "reading_time timestamp_ntz, plant_id bigint, inverter_id string, ac_power double, module_temp double, "
    "irradiation double, status string",
    key=GENERATION.key,
    by_day=True,
    ordered_by="inverter_id",
)
HOURLY_ENERGY = Table(
    "plant_hourly_energy",
    "day date, plant_id bigint, hour_start timestamp_ntz, n_readings bigint, n_inverters bigint, actual_kwh double, "
    "max_ac_kw double",
    key=("plant_id", "hour_start"),
    by_day=True,
)
CLEANERS = {
    "generation": (cleaning.dedup_generation, CLEAN_GENERATION),
    "weather": (cleaning.dedup_weather, CLEAN_WEATHER),
}


def start_clean_generation(
    generation_feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends the first valid row of each reading to ``clean_generation``.

    Duplicates are dropped no matter how late they arrive.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _ingest(store, batch_id, generation=batch)

    return start(generation_feed, store, CLEAN_GENERATION.name, process_batch, every)


def start_labelled_readings(
    generation_feed: DataFrame,
    weather_feed: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that joins the two feeds into ``labelled_readings``.

    A reading is appended once both its generation and weather rows have arrived, in either order.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_keys, days = _ingest(
            store,
            batch_id,
            generation=batch.filter("is_generation").select(*generation_feed.columns),
            weather=batch.filter("NOT is_generation").select(*weather_feed.columns),
        )
        join_inputs = run_concurrently(
            store.spark,
            *(
                partial(store.matching, table, batch_keys)
                for _, table in CLEANERS.values()
            ),
        )
        insert_new(
            store,
            LABELLED_READINGS,
            scratch_table(combine_feeds(*join_inputs, settings)),
            days,
        )

    tagged_feeds = [
        generation_feed.selectExpr("*", "true AS is_generation"),
        weather_feed.selectExpr("*", "false AS is_generation"),
    ]
    return start(
        union_all(tagged_feeds), store, LABELLED_READINGS.name, process_batch, every
    )


def start_hourly_energy(
    generation_feed: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts hourly aggregates into ``plant_hourly_energy``.

    Each hour that receives a row is recomputed from the clean rows, so its aggregates stay exact.
    """

    def with_hour(rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            "*", f"{DAY} AS day", f"{truncate_to_hour('reading_time')} AS hour_start"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_keys, days = _ingest(store, batch_id, generation=batch)
        # A bitmask keeps the affected hours small enough to broadcast, which avoids shuffling the stored rows.
        hour_mask_exprs = alias_exprs(hours="bit_or(shiftleft(1, hour(reading_time)))")
        affected_hours = (
            with_hour(batch_keys).groupBy(*PLANT_DAY_KEYS).agg(*hour_mask_exprs)
        )
        hourly_energy = (
            join_lookup(
                with_hour(store.read(CLEAN_GENERATION, days)),
                affected_hours,
                PLANT_DAY_KEYS,
                "inner",
            )
            .filter("getbit(hours, hour(reading_time)) = 1")
            .groupBy("day", *HOURLY_ENERGY.key)
            .agg(
                *alias_exprs(
                    n_readings="count(*)",
                    n_inverters="count(DISTINCT inverter_id)",
                    actual_kwh=solar.energy_kwh("sum(ac_power)", settings),
                    max_ac_kw="max(ac_power)",
                )
            )
        )
        upsert(store, HOURLY_ENERGY, scratch_table(hourly_energy), days)

    return start(generation_feed, store, HOURLY_ENERGY.name, process_batch, every)


def _ingest(
    store: Store, batch_id: int, **feeds: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Quarantine a micro-batch's invalid rows and insert its new readings into the clean tables.

    Returns the (plant, time) keys and days of all its readings, new or existing, so a replay returns the same result.
    """

    def ingest_feed(name: str, feed: DataFrame) -> tuple[DataFrame, list[date]]:
        dedup, table = CLEANERS[name]
        deduplicated, days = stage_table_with_days(
            dedup(feed, by_day=True).drop("copies")
        )
        insert_new(store, table, deduplicated, days)
        return deduplicated.select(*PLANT_TIME_KEYS), days

    write_quarantine = partial(
        store.replace_batch, QUARANTINE, cleaning.rejected_rows(**feeds), batch_id
    )
    _, *feed_results = run_concurrently(
        store.spark,
        write_quarantine,
        *(partial(ingest_feed, name, feed) for name, feed in feeds.items()),
    )
    return union_all([keys for keys, _ in feed_results]), sorted(
        {day for _, days in feed_results for day in days}
    )
