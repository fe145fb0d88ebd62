"""Full loads of the four base tables from raw feeds or CSV exports."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.operators import audits, cleaning, profiling
from heliofleet.operators.readings import PLANT_TIME_KEYS, join_weather, join_inverters
from heliofleet.scaling.checkpoints import checkpoint, scratch_table
from heliofleet.scaling.concurrency import run_concurrently
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.exports import Exports
from heliofleet.sources.journal import NEW_PLANTS, Journal
from heliofleet.sources.store import Reports, Store
from heliofleet.tables import (
    BASE_TABLES,
    GENERATION,
    INVERTERS,
    PLANTS,
    QUARANTINE,
    WEATHER,
    Table,
)


@dataclass(frozen=True)
class Delivery:
    """The result of cleaning one batch of generation and weather feeds.

    Attributes:
        tables: The rows for each base table, with readings partitioned by day.
        sightings: All inverter-plant pairs in valid rows, including those discarded during conflict resolution.
        repaired_plants: The plants whose DC power was scaled down.
        rejects: The invalid rows to quarantine.
    """

    tables: dict[Table, DataFrame]
    sightings: DataFrame
    repaired_plants: DataFrame
    rejects: DataFrame

    def computed(self) -> "Delivery":
        """Return a copy with the cleaned readings materialised as scratch tables, for jobs that reuse them."""
        fact_tables = [table for table in self.tables if table.by_day]
        materialised = run_concurrently(
            self.rejects.sparkSession,
            *(partial(scratch_table, self.tables[table]) for table in fact_tables),
        )
        return replace(self, tables=self.tables | dict(zip(fact_tables, materialised)))


def clean_feeds(
    generation_feed: DataFrame,
    weather_feed: DataFrame,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> Delivery:
    """Repair, conform and deduplicate the feeds, and derive the plant and inverter dimensions.

    Each feed is read, parsed and staged only once.

    Args:
        strict: Raise ``ConstraintError`` if a row is invalid or an inverter appears under multiple plants. Otherwise,
            invalid rows are rejected and each inverter is assigned to the first plant it appears under.
    """
    spark = generation_feed.sparkSession
    generation_feed, weather_feed = run_concurrently(
        spark,
        partial(cleaning.stage_feed, generation_feed),
        partial(cleaning.stage_feed, weather_feed),
    )
    if strict:
        audits.enforce(audits.audit_feed_constraints(generation_feed, weather_feed))
    misscaled_plants, inverter_plant_pairs = run_concurrently(
        spark,
        lambda: checkpoint(cleaning.find_misscaled_plants(generation_feed, settings)),
        lambda: checkpoint(cleaning.get_inverter_plant_pairs(generation_feed)),
    )
    repaired_feed = cleaning.repair_dc_scale(
        generation_feed, misscaled_plants, settings
    )
    generation = cleaning.dedup_generation(repaired_feed, by_day=True).drop(
        "arrival_id", "copies"
    )
    weather = cleaning.dedup_weather(weather_feed, by_day=True).drop(
        "arrival_id", "copies"
    )
    inverters = cleaning.build_inverters(inverter_plant_pairs)
    tables = {
        PLANTS: cleaning.build_plants(inverters),
        INVERTERS: inverters,
        GENERATION: generation,
        WEATHER: weather,
    }
    rejects = cleaning.rejected_rows(generation=generation_feed, weather=weather_feed)
    return Delivery(tables, inverter_plant_pairs, misscaled_plants, rejects)


def load_feeds(
    generation_feed: DataFrame,
    weather_feed: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> Reports:
    """Overwrite the store's base tables and quarantine table from the feeds. Safe to rerun if interrupted."""
    delivery = clean_feeds(generation_feed, weather_feed, settings, strict)
    audits.enforce(audits.audit_keys(delivery.tables))
    Journal(store, NEW_PLANTS).abandon()
    store.replace_all({**delivery.tables, QUARANTINE: delivery.rejects}, gathered=True)
    weather_counts = (
        store.read(WEATHER)
        .groupBy("plant_id")
        .agg(*alias_exprs(weather_rows="count(*)"))
    )
    return store.save_reports(
        {
            "table_counts": count_base_table_rows(store),
            "repaired_plants": delivery.repaired_plants,
            "inverters_in_two_plants": delivery.tables[INVERTERS].filter(
                "n_plants > 1"
            ),
            "weather_of_unknown_plants": weather_counts.join(
                store.read(PLANTS), "plant_id", "left_anti"
            ),
        }
    )


def load_exports(
    export_dir: str, store: Store, settings: Settings = DEFAULTS, strict: bool = False
) -> Reports:
    """Run :func:`load_feeds` on the CSV exports in ``export_dir`` and also report a sample of five joined readings."""

    def read_feed(feed_name: str) -> DataFrame:
        return Exports.read(store.spark, export_dir, [feed_name]).numbered_feed(
            feed_name, cleaning.stage_feed
        )

    feeds = run_concurrently(
        store.spark, lambda: read_feed("generation"), lambda: read_feed("weather")
    )
    reports = load_feeds(*feeds, store, settings, strict)
    return reports | store.save_reports({"sample_readings": sample_readings(store)})


def explore_exports(export_dir: str, output: Store) -> Reports:
    """Profile and preview the CSV exports in ``export_dir`` before they are loaded."""
    exports = Exports.read(output.spark, export_dir)
    return output.save_reports(
        {
            "file_profiles": profiling.profile_exports(exports),
            "file_previews": profiling.preview_exports(exports),
        }
    )


def count_base_table_rows(store: Store) -> DataFrame:
    """Count the rows in each base table."""
    return profiling.table_counts(
        {table.name: store.read(table) for table in BASE_TABLES}
    )


def sample_readings(store: Store, n: int = 5) -> DataFrame:
    """Return ``n`` arbitrary daylight readings with their weather, to verify that the loaded tables join.

    A small subset of rows with positive AC power is almost always enough. If not, fall back to joining the full tables.
    """

    def take_sample(generation: DataFrame) -> DataFrame:
        joined = join_weather(
            generation, store.read(INVERTERS), store.read(WEATHER)
        ).filter(solar.IS_DAYLIGHT)
        return checkpoint(
            joined.select(
                "reading_time", "inverter_id", "ac_power", "irradiation"
            ).limit(n)
        )

    subset_sample = take_sample(
        store.read(GENERATION).filter("ac_power > 0").limit(20 * n)
    )
    return (
        subset_sample
        if subset_sample.count() == n
        else take_sample(store.read(GENERATION))
    )


def control_totals(store: Store) -> DataFrame:
    """Compute per-plant counts, time ranges and sums from the store, for reconciliation with the source system."""
    inverter_totals = (
        store.read(GENERATION)
        .groupBy("inverter_id")
        .agg(
            *alias_exprs(
                n="count(*)",
                first="min(reading_time)",
                last="max(reading_time)",
                dc="sum(dc_power)",
                ac="sum(ac_power)",
            )
        )
    )
    generation_totals = (
        store.read(INVERTERS)
        .join(inverter_totals, "inverter_id", "left")
        .groupBy("plant_id")
        .agg(
            *alias_exprs(
                n_inverters="count(*)",
                generation_rows="sum(n)",
                first_time="min(first)",
                last_time="max(last)",
                dc_sum="sum(dc)",
                ac_sum="sum(ac)",
            )
        )
    )
    weather = store.read(WEATHER)
    weather_totals = weather.groupBy("plant_id").agg(
        *alias_exprs(weather_rows="count(*)", irradiation_sum="sum(irradiation)")
    )
    return (
        store.read(PLANTS)
        .selectExpr("plant_id", "true AS listed")
        .join(weather_totals, "plant_id", "full")
        .join(generation_totals, "plant_id", "left")
        .selectExpr(
            "plant_id",
            "listed IS NOT NULL AS listed",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("n_inverters", "generation_rows", "weather_rows")
            ),
            "first_time",
            "last_time",
            "dc_sum",
            "ac_sum",
            "irradiation_sum",
        )
    )


def read_loaded_generation(store: Store) -> DataFrame:
    """Read the stored generation rows with their plant ID and whether weather exists for that plant and timestamp."""
    return (
        join_inverters(store.read(GENERATION), store.read(INVERTERS), "left")
        .join(
            store.read(WEATHER).selectExpr(*PLANT_TIME_KEYS, "true AS has_weather"),
            PLANT_TIME_KEYS,
            "left",
        )
        .selectExpr(
            *GENERATION.key,
            "plant_id",
            *cleaning.POWER_MEASURES,
            "has_weather IS NOT NULL AS has_weather",
        )
    )
