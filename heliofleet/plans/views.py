"""Temporary views over the base tables and standard analyses, for ad-hoc SQL."""

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from heliofleet.plans import serving
from heliofleet.plans.fleet import Fleet
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.store import Store
from heliofleet.tables import GENERATION, INVERTERS, PERFORMANCE, PLANTS, WEATHER

logger = logging.getLogger(__name__)


def register_views(
    store: Store, settings: Settings = DEFAULTS, output: Store | None = None
) -> list[str]:
    """Create or replace temporary views over the store's current data, and return their names.

    Model views use the results published to ``output`` (``store`` by default) and the settings they were computed
    with. In that case registration scans no readings, and queries scan only the days they filter on, since every view
    over readings has a ``day`` column. If no model has been published, one is fitted using ``settings``.
    """
    output = output or store
    if output.has(PERFORMANCE):
        stored_model = serving.StoredModel(store, output)
        if stored_model.is_stale():
            logger.warning(
                "The model output is older than the tables, and leaves out the readings added since."
            )
        settings = stored_model.settings
        model_views = stored_model.relations()
    else:
        fleet = Fleet.of(store, settings)
        scored = serving.load_modelled_readings(store, fleet.capacity, settings)
        model_views = {
            "performance": scored.select(*PERFORMANCE.columns, "day"),
            "daily_performance": fleet.daily_performance,
            "flagged_days": fleet.flagged_days,
            "inverter_summary": fleet.inverter_summary,
        }
    views = {
        "plants": store.read(PLANTS),
        "inverters": store.read(INVERTERS),
        "generation": store.read_dated(GENERATION),
        "weather": store.read_dated(WEATHER),
        "readings": serving.load_readings_with_day(store, settings),
        **model_views,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_query(
    spark: SparkSession, sql: str, parameters: dict[str, Any] | list[Any] | None = None
) -> DataFrame:
    """Run ``sql`` against the views. Parameters are bound to ``:name`` or ``?`` markers, never parsed as SQL."""
    return spark.sql(sql, args=parameters)
