"""Analysis jobs: data quality checks, the expected-power model and flagging. None modifies the base tables."""

import logging

from pyspark.sql import DataFrame

from heliofleet.operators import losses, model, quality
from heliofleet.plans.fleet import Fleet
from heliofleet.scaling.checkpoints import checkpoint
from heliofleet.scaling.concurrency import run_concurrently
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.journal import Journal
from heliofleet.sources.stamps import LineageRecord
from heliofleet.sources.store import Reports, Store
from heliofleet.tables import (
    DAILY_PERFORMANCE,
    FLAGGED_DAYS,
    GENERATION,
    INVERTER_SUMMARY,
    INVERTERS,
    PERFORMANCE,
    WEATHER,
)

MODEL_INPUTS = (GENERATION, INVERTERS, WEATHER)
ANALYSES = (DAILY_PERFORMANCE, FLAGGED_DAYS, INVERTER_SUMMARY)

logger = logging.getLogger(__name__)


def check_quality(
    store: Store, output: Store, settings: Settings = DEFAULTS
) -> Reports:
    """Run the six data quality checks and save their full results, combined findings and a summary."""
    fleet = Fleet.of(store, settings)
    results = quality.run_checks(
        fleet.generation, fleet.inverters, fleet.weather, settings
    )
    reports = output.save_reports(
        {**results, "quality_findings": quality.combine_findings(results)}
    )
    reports |= output.save_reports(
        {"quality_summary": quality.count_findings(reports["quality_findings"])}
    )
    for check in reports["quality_summary"].filter("n_rows = 0").collect():
        logger.info("The %s check found no rows.", check.check_name)
    return reports


def model_performance(
    store: Store, output: Store, settings: Settings = DEFAULTS
) -> Reports:
    """Fit plant capacities, overwrite the ``performance`` table, and report each plant and the five worst inverters."""
    with get_model_lineage(store, output).publishing(settings):
        fleet = Fleet.of(store, settings)
        plants = losses.compute_plant_performance(
            fleet.day_totals,
            capacity_kw="max(capacity_kw)",
            scored_rows="sum(n_scored)",
        )
        reports = {
            "plant_performance": plants,
            "lowest_inverters": losses.get_worst_inverter_energies(fleet.day_totals),
        }
        saved, _ = run_concurrently(
            output.spark,
            lambda: output.save_reports(reports),
            lambda: output.replace(PERFORMANCE, fleet.scored),
        )
    return saved


def store_expected_power(
    store: Store, output: Store, settings: Settings = DEFAULTS
) -> None:
    """Overwrite the ``performance`` table like :func:`model_performance`, but skip the reports."""
    with get_model_lineage(store, output).publishing(settings):
        output.replace(
            PERFORMANCE, Fleet.of(store, settings).for_single_readings().scored
        )


def flag_issues(store: Store, output: Store, settings: Settings = DEFAULTS) -> Reports:
    """Publish daily performance, flagged days, inverter summaries and loss reports from the stored model output.

    Raises ``StaleOutputError`` if the base tables have changed since the model ran, to avoid dropping readings.
    """
    get_model_lineage(store, output).require_current()
    totals = checkpoint(
        model.compute_day_totals_from_scored(
            read_scored_readings(store, output, settings).filter("scored"), settings
        )
    )
    daily = losses.daily_performance(totals)
    flags = losses.flagged_days(daily, settings)
    summary = losses.inverter_summary(totals)
    tables = dict(zip(ANALYSES, (daily, flags, summary)))
    reports = {
        "loss_by_plant": losses.loss_by_plant(summary),
        "worst_inverters": losses.get_worst_inverters(summary),
        "flags_by_reason": losses.aggregate_flags_by_reason(flags),
        "worst_days": losses.get_worst_days(flags),
        "fleet_findings": losses.fleet_findings(totals, settings),
    }
    Journal(output, DAILY_PERFORMANCE.name).abandon()
    with get_flag_lineage(output).publishing(settings):
        saved, _ = run_concurrently(
            output.spark,
            lambda: output.save_reports(reports),
            lambda: output.replace_all(tables),
        )
    return saved


def read_scored_readings(
    store: Store, output: Store, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the store's daylight readings. Rows marked ``scored`` include the expected power stored in ``output``."""
    return model.join_expected_power(
        *map(store.read, MODEL_INPUTS), output.read(PERFORMANCE), settings
    )


def get_model_lineage(store: Store, output: Store) -> LineageRecord:
    """Return the lineage record linking the ``performance`` table to its upstream base tables."""
    return LineageRecord(output, "model", [store.path(table) for table in MODEL_INPUTS])


def get_flag_lineage(output: Store) -> LineageRecord:
    """Return the lineage record linking the three analysis tables to the upstream ``performance`` table."""
    return LineageRecord(output, "flag", [output.path(PERFORMANCE)])
