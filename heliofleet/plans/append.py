"""Append new plants and their readings to an existing store."""

from functools import partial

from pyspark.sql import DataFrame

from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.frames import union_all
from heliofleet.operators import audits, cleaning
from heliofleet.plans.load import clean_feeds
from heliofleet.plans.merge import add_to_quarantine
from heliofleet.scaling.checkpoints import checkpoint, checkpoint_with_stats
from heliofleet.scaling.concurrency import run_concurrently
from heliofleet.scaling.joins import join_lookup
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.journal import NEW_PLANTS, Entry, Journal
from heliofleet.sources.store import Reports, Store, collect_days
from heliofleet.tables import BASE_TABLES, GENERATION, INVERTERS, PLANTS, WEATHER, Table


def append_new_plants(
    generation_feed: DataFrame,
    weather_feed: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> Reports:
    """Append new plants from the feeds, rejecting any that already exist or have conflicting inverter IDs.

    The append is all-or-nothing per plant: rows are staged before any table is modified, and if a run is interrupted,
    the next run first publishes the rows it staged.
    """
    store.require_updatable(*BASE_TABLES)
    journal = Journal(store, NEW_PLANTS)
    if pending_entry := journal.unfinished():
        _publish(store, journal, pending_entry, resuming=True)

    delivery = clean_feeds(generation_feed, weather_feed, settings, strict).computed()
    outcomes = checkpoint(_classify_plants(delivery.sightings, store))
    accepted_plants = checkpoint_with_stats(
        outcomes.filter("outcome = 'appended'").select("plant_id")
    )
    new_rows = {
        table: join_lookup(
            df,
            accepted_plants,
            ["plant_id"],
            "left_semi",
            spread_by=", ".join(table.key),
        )
        for table, df in delivery.tables.items()
    }
    days = collect_days(union_all([new_rows[GENERATION], new_rows[WEATHER]]))
    combined = {
        table: union_all([store.read_or_empty(table, days), new_rows[table]])
        for table in new_rows
    }
    audits.enforce(audits.audit_keys(combined))

    run_concurrently(
        store.spark,
        partial(journal.stage, new_rows),
        partial(add_to_quarantine, store, delivery.rejects),
    )
    _publish(store, journal, journal.mark_staged(days), resuming=False)
    return store.save_reports({"appended_plants": _build_summary(outcomes, new_rows)})


def _classify_plants(inverter_plant_pairs: DataFrame, store: Store) -> DataFrame:
    """Assign an ``outcome`` to each incoming plant. An ID counts as existing if any base table contains it."""

    def read_stored_ids(column: str, *tables: Table) -> DataFrame:
        return union_all(
            [store.read_or_empty(table).select(column) for table in tables]
        )

    multi_plant_inverters = (
        cleaning.build_inverters(inverter_plant_pairs)
        .filter("n_plants > 1")
        .select("inverter_id")
    )
    unavailable_ids = (
        read_stored_ids("inverter_id", INVERTERS, GENERATION)
        .union(multi_plant_inverters)
        .distinct()
    )
    existing_plants = read_stored_ids("plant_id", PLANTS, INVERTERS, WEATHER).distinct()
    return (
        inverter_plant_pairs.join(
            unavailable_ids.selectExpr("*", "true AS taken"), "inverter_id", "left"
        )
        .groupBy("plant_id")
        .agg(*alias_exprs(conflict="max(taken)"))
        .join(existing_plants.selectExpr("*", "true AS known"), "plant_id", "left")
        .selectExpr(
            "plant_id",
            "CASE WHEN known THEN 'known_plant' WHEN conflict THEN 'inverter_conflict' ELSE 'appended' END AS outcome",
        )
    )


def _publish(store: Store, journal: Journal, entry: Entry, resuming: bool) -> None:
    def append_staged_rows(table: Table) -> None:
        staged_rows = journal.staged(table)
        store.append(
            table,
            store.absent(table, staged_rows) if resuming else staged_rows,
            gathered=True,
        )

    run_concurrently(
        store.spark, *(partial(append_staged_rows, table) for table in BASE_TABLES)
    )
    journal.mark_published(entry)


def _build_summary(outcomes: DataFrame, new_rows: dict[Table, DataFrame]) -> DataFrame:
    tagged_dfs = [
        new_rows[INVERTERS].selectExpr("plant_id", "true AS inverter"),
        new_rows[GENERATION].selectExpr("plant_id", "true AS generation", "dc_power"),
        new_rows[WEATHER].selectExpr("plant_id", "true AS weather"),
    ]
    counts = (
        union_all(tagged_dfs)
        .groupBy("plant_id")
        .agg(
            *alias_exprs(
                inverters_added="count(inverter)",
                generation_added="count(generation)",
                weather_added="count(weather)",
                dc_sum="sum(dc_power)",
            )
        )
    )
    return outcomes.join(counts, "plant_id", "left").fillna(
        0, ["inverters_added", "generation_added", "weather_added"]
    )
