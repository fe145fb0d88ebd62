"""Serving queries over published job outputs, without refitting the model.

These DataFrames use plain joins and aggregations with no materialized intermediates, so Spark can push plant,
inverter and day predicates down to every scan. Selective queries stay cheap regardless of fleet size.
"""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.operators import dashboard, losses, model
from heliofleet.operators.readings import (
    PLANT_DAY_KEYS,
    PLANT_TIME_KEYS,
    prepare_inverter_day_grouping,
    label_status,
)
from heliofleet.plans.analysis import (
    ANALYSES,
    get_flag_lineage,
    get_model_lineage,
    read_scored_readings,
)
from heliofleet.scaling.joins import broadcast_if_small
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.store import Store, checkpoint_with_days
from heliofleet.tables import (
    DAILY_PERFORMANCE,
    GENERATION,
    INVERTERS,
    PERFORMANCE,
    WEATHER,
)


def load_readings_with_day(store: Store, settings: Settings = DEFAULTS) -> DataFrame:
    """Load readings with a ``day`` column, which is part of the join key so that day filters prune both tables."""
    joined = (
        store.read_dated(GENERATION)
        .join(store.read(INVERTERS), "inverter_id")
        .join(store.read_dated(WEATHER), [*PLANT_TIME_KEYS, "day"])
    )
    measures = [
        "dc_power",
        "ac_power",
        "daily_yield",
        "ambient_temp",
        "module_temp",
        "irradiation",
    ]
    return label_status(joined, settings).select(
        "reading_time", "plant_id", "inverter_id", *measures, "status", "day"
    )


def load_modelled_readings(
    store: Store, capacity: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daylight rows of :func:`load_readings_with_day`, with ``expected_ac`` computed from ``capacity``."""
    daylight = load_readings_with_day(store, settings).filter(solar.IS_DAYLIGHT)
    with_capacity = daylight.join(broadcast_if_small(capacity), "plant_id", "left")
    return with_capacity.selectExpr(
        *daylight.columns, f"capacity_kw * {solar.unit_output(settings)} AS expected_ac"
    )


def load_power_curves(
    store: Store,
    capacity: DataFrame,
    selection: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load power curves for the ``inverter_id`` and ``day`` pairs in ``selection``, scanning only those days."""
    selection, days = checkpoint_with_days(selection)
    generation = store.read_dated(GENERATION, days).join(
        broadcast_if_small(selection), selection.columns, "left_semi"
    )
    scored = model.score_readings(
        generation, store.read(INVERTERS), store.read(WEATHER, days), capacity, settings
    )
    return dashboard.get_power_curves(scored)


@dataclass(frozen=True)
class StoredModel:
    """Query interface over the base tables in ``store`` and the expected power published to ``output``."""

    store: Store
    output: Store

    @cached_property
    def settings(self) -> Settings:
        """The settings used to compute the published outputs."""
        lineage = (
            get_flag_lineage(self.output)
            if self._has_analyses
            else get_model_lineage(self.store, self.output)
        )
        return lineage.settings() or DEFAULTS

    def is_stale(self) -> bool:
        """Return whether the base tables were written to after the model ran. See :meth:`coverage` for details."""
        return get_model_lineage(self.store, self.output).is_stale()

    def relations(self) -> dict[str, DataFrame]:
        """Return ``performance`` and the three analysis tables, recomputing the analyses if missing or stale."""
        performance = {PERFORMANCE.name: self.output.read_dated(PERFORMANCE)}
        if self._has_analyses:
            return performance | {
                table.name: self.output.read(table) for table in ANALYSES
            }
        daily = self.daily_performance()
        totals = model.compute_day_totals_from_scored(self._scored(), self.settings)
        derived = (
            daily,
            losses.flagged_days(daily, self.settings),
            losses.inverter_summary(totals),
        )
        return performance | {table.name: df for table, df in zip(ANALYSES, derived)}

    def daily_performance(
        self,
        plant: int | None = None,
        inverter: str | None = None,
        day: date | None = None,
    ) -> DataFrame:
        """Return daily performance, optionally filtered by plant, inverter or day."""
        predicate = self._scope(plant, inverter, day)
        if self._has_analyses:
            return _filter_by_inverter(
                self.output.read(DAILY_PERFORMANCE).filter(predicate), inverter
            )
        totals = model.compute_day_totals_from_scored(
            self._scored().filter(predicate), self.settings
        )
        daily = losses.daily_ratios(totals).join(
            losses.compute_plant_day_ratios(totals), ["day", "plant_id"]
        )
        return _filter_by_inverter(daily, inverter)

    def curves(
        self,
        plant: int | None = None,
        inverter: str | None = None,
        day: date | None = None,
    ) -> DataFrame:
        """Return power curves, optionally filtered by plant, inverter or day."""
        return _filter_by_inverter(
            dashboard.get_power_curves(
                self._scored().filter(self._scope(plant, inverter, day))
            ),
            inverter,
        )

    def coverage(self) -> DataFrame:
        """Summarise the scored and unscored daylight readings per plant and day.

        Capacity is fitted over a plant's full history, so one unscored reading marks all of its days as ``stale``.
        """
        readings, _ = prepare_inverter_day_grouping(
            read_scored_readings(self.store, self.output, self.settings)
        )
        return (
            readings.groupBy(*PLANT_DAY_KEYS)
            .agg(
                *alias_exprs(
                    scored_rows="count_if(scored)",
                    unscored_rows="count_if(NOT scored)",
                    stored_expected_kwh=solar.energy_kwh(
                        "sum(expected_ac)", self.settings
                    ),
                    unscored_kwh=solar.energy_kwh(
                        "sum(if(scored, NULL, ac_power))", self.settings
                    ),
                )
            )
            .selectExpr(
                "*", "max(unscored_rows) OVER (PARTITION BY plant_id) > 0 AS stale"
            )
        )

    @cached_property
    def _has_analyses(self) -> bool:
        return (
            all(map(self.output.has, ANALYSES))
            and not get_flag_lineage(self.output).is_stale()
        )

    def _scored(self) -> DataFrame:
        daylight = load_readings_with_day(self.store, self.settings).filter(
            solar.IS_DAYLIGHT
        )
        return daylight.join(
            self.output.read_dated(PERFORMANCE), [*PERFORMANCE.key, "day"]
        )

    def _scope(
        self, plant: int | None, inverter: str | None, day: date | None
    ) -> Column:
        """Build a plant and day predicate. An inverter selects its whole plant, as needed for the plant average."""
        predicate = lit(True) if day is None else expr(f"day = DATE'{day}'")
        if inverter is not None:
            inverter_row = _filter_by_inverter(
                self.store.read(INVERTERS), inverter
            ).first()
            predicate &= col("plant_id") == (inverter_row and inverter_row.plant_id)
        return predicate if plant is None else predicate & (col("plant_id") == plant)


def _filter_by_inverter(df: DataFrame, inverter: str | None) -> DataFrame:
    return df if inverter is None else df.filter(col("inverter_id") == inverter)
