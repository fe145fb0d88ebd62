"""Incrementally merge late-arriving and re-sent readings, and restate previously published results."""

from functools import partial

from pyspark.sql import DataFrame

from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.frames import union_all
from heliofleet.operators import audits
from heliofleet.operators.cleaning import dedup_generation
from heliofleet.operators.readings import join_inverters
from heliofleet.operators.reconciliation import reconcile_feed_with_store
from heliofleet.plans.fleet import Fleet
from heliofleet.plans.load import Delivery, clean_feeds
from heliofleet.scaling.checkpoints import checkpoint, checkpoint_with_stats
from heliofleet.scaling.concurrency import run_concurrently
from heliofleet.scaling.joins import join_lookup
from heliofleet.scaling.timelines import TIME_BUCKET, build_time_masks
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.journal import finish_rewrite, upsert
from heliofleet.sources.store import Reports, Store, checkpoint_with_days
from heliofleet.tables import (
    DAILY_PERFORMANCE,
    GENERATION,
    INVERTERS,
    QUARANTINE,
    WEATHER,
    Table,
)


def compare_with_store(
    generation_feed: DataFrame, store: Store, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile re-sent readings with stored ones as a merge dry run, reading only the affected day partitions."""
    incoming, days = checkpoint_with_days(
        dedup_generation(generation_feed).select(*GENERATION.key, "ac_power")
    )
    return reconcile_feed_with_store(incoming, store.read(GENERATION, days), settings)


def merge_late_readings(
    generation_feed: DataFrame,
    weather_feed: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> Reports:
    """Merge the feeds into the store and report existing, inserted and ignored row counts per inverter."""
    delivery, pre_merge_counts = run_concurrently(
        store.spark,
        lambda: clean_feeds(generation_feed, weather_feed, settings, strict).computed(),
        lambda: checkpoint(
            _count_rows_per_inverter(store.read_or_empty(GENERATION), "stored_rows")
        ),
    )
    merge_delivery(delivery, store)
    merge_summary = (
        _compute_inverter_totals(store)
        .join(pre_merge_counts, "inverter_id", "left")
        .join(
            _count_rows_per_inverter(delivery.tables[GENERATION], "delivered"),
            "inverter_id",
            "left",
        )
        .fillna(0, ["stored_rows", "delivered"])
        .selectExpr(
            "inverter_id",
            "plant_id",
            "stored_rows",
            "n - stored_rows AS inserted_rows",
            "delivered - (n - stored_rows) AS ignored_rows",
            "rows_with_weather",
            "dc_sum",
            "ac_sum",
        )
    )
    return store.save_reports({"merged_inverters": merge_summary})


def merge_delivery(delivery: Delivery, store: Store) -> None:
    """Insert incoming rows whose keys are not yet in the store, leaving existing rows unchanged.

    Only the affected day partitions are read, and no existing files are rewritten. The merge is idempotent: rerunning
    it after an interruption inserts only the missing rows.
    """

    def insert_new_rows(table: Table, df: DataFrame) -> None:
        store.append(table, store.absent(table, df), gathered=True)

    store.require_updatable(*delivery.tables)
    audits.enforce(audits.audit_keys(delivery.tables))
    inserts = [
        partial(insert_new_rows, table, df) for table, df in delivery.tables.items()
    ]
    run_concurrently(
        store.spark, *inserts, partial(add_to_quarantine, store, delivery.rejects)
    )


def add_to_quarantine(store: Store, rejects: DataFrame) -> None:
    """Append rejected rows that are not already in the quarantine table."""
    store.append(QUARANTINE, rejects.subtract(store.read_or_empty(QUARANTINE)))


def restate_daily_performance(
    generation_feed: DataFrame,
    weather_feed: DataFrame,
    store: Store,
    output: Store,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the feeds into ``store``, and upsert the daily performance published in ``output``.

    Capacity is fitted over a plant's full history, so all days of each affected plant are recomputed; other plants are
    skipped. Returns the published table with a ``change`` column: ``inserted``, ``updated`` or ``unchanged``.
    """
    delivery = clean_feeds(generation_feed, weather_feed, settings).computed()
    merge_delivery(delivery, store)
    finish_rewrite(output, DAILY_PERFORMANCE)

    key_cols = list(DAILY_PERFORMANCE.key)
    value_struct = f"struct({', '.join(name for name in DAILY_PERFORMANCE.columns if name not in key_cols)})"
    published = output.read_or_empty(DAILY_PERFORMANCE).selectExpr(
        *key_cols, f"{value_struct} AS published"
    )
    changes, days = checkpoint_with_days(
        _get_affected_fleet(delivery, store, settings)
        .daily_performance.join(published, key_cols, "left")
        .filter(f"NOT published <=> {value_struct}")
        .selectExpr(
            *DAILY_PERFORMANCE.columns,
            "if(published IS NULL, 'inserted', 'updated') AS change",
        )
    )
    if days:
        upsert(output, DAILY_PERFORMANCE, changes.drop("change"), days)
    return (
        output.read_or_empty(DAILY_PERFORMANCE)
        .join(changes.select(*key_cols, "change"), key_cols, "left")
        .selectExpr(
            *DAILY_PERFORMANCE.columns, "coalesce(change, 'unchanged') AS change"
        )
    )


def _get_affected_fleet(delivery: Delivery, store: Store, settings: Settings) -> Fleet:
    """Filter the merged fleet to the plants affected by the delivery. Existing inverters keep their stored plant."""
    inverters = store.read(INVERTERS)
    plant_sources = [
        inverters.join(delivery.tables[INVERTERS], "inverter_id", "left_semi"),
        delivery.tables[WEATHER],
    ]
    affected_plants = checkpoint_with_stats(
        union_all([df.select("plant_id") for df in plant_sources]).distinct()
    )
    return Fleet(
        store.read(GENERATION),
        join_lookup(inverters, affected_plants, ["plant_id"], "left_semi"),
        join_lookup(
            store.read(WEATHER),
            affected_plants,
            ["plant_id"],
            "left_semi",
            spread_by="reading_time",
        ),
        settings,
    )


def _compute_inverter_totals(store: Store) -> DataFrame:
    """Compute each inverter's row count, power sums and number of rows with weather.

    Joins timestamp bitmasks instead of individual readings.
    """
    aggregations = {
        "n": "count(*)",
        "dc_sum": "sum(dc_power)",
        "ac_sum": "sum(ac_power)",
    }
    generation_masks = checkpoint(
        build_time_masks(store.read(GENERATION), ["inverter_id"], **aggregations)
    )
    weather_masks = build_time_masks(
        store.read(WEATHER), ["plant_id"]
    ).withColumnRenamed("times", "measured")
    total_exprs = {name: f"sum({name})" for name in aggregations}
    return (
        join_lookup(
            join_inverters(
                generation_masks, store.read(INVERTERS), "left", time=TIME_BUCKET
            ),
            weather_masks,
            ["plant_id", TIME_BUCKET],
        )
        .groupBy("inverter_id", "plant_id")
        .agg(
            *alias_exprs(
                **total_exprs,
                rows_with_weather="coalesce(sum(bit_count(times & measured)), 0)",
            )
        )
    )


def _count_rows_per_inverter(generation: DataFrame, count_col: str) -> DataFrame:
    return generation.groupBy("inverter_id").agg(
        *alias_exprs(**{count_col: "count(*)"})
    )
