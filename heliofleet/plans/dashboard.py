"""Build the fleet dashboard's serving tables, laid out so that each page reads only the data it displays."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from heliofleet.operators import dashboard
from heliofleet.plans.analysis import (
    get_flag_lineage,
    get_model_lineage,
    read_scored_readings,
)
from heliofleet.scaling.concurrency import run_concurrently
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.store import Store
from heliofleet.tables import (
    DAILY_PERFORMANCE,
    FLAGGED_DAYS,
    INVERTER_SUMMARY,
    PLANTS,
    Table,
)

# Sort by plant or inverter instead of partitioning by them, so the file count stays proportional to the data size.
PLANT_LIST = Table(
    "plant_list",
    "plant_id bigint, n_inverters bigint, performance_ratio double, lost_kwh double, downtime_share_pct double, "
    "avg_availability_pct double",
    lookup_by=("plant_id",),
)
PLANT_INVERTERS = Table(
    "plant_inverters",
    f"{INVERTER_SUMMARY.schema}, rank_in_plant bigint",
    lookup_by=("plant_id", "rank_in_plant"),
)
PLANT_DAILY_ENERGY = Table(
    "plant_daily_energy",
    "plant_id bigint, day date, actual_kwh double, expected_kwh double",
    lookup_by=("plant_id", "day"),
)
PLANT_FLAGS = Table(
    "plant_flags",
    f"{FLAGGED_DAYS.schema}, rank_in_plant bigint",
    lookup_by=("plant_id", "rank_in_plant"),
)
INVERTER_DAYS = Table(
    "inverter_days", "inverter_id string, day date", lookup_by=("inverter_id", "day")
)
POWER_CURVES = Table(
    "power_curves",
    "plant_id bigint, inverter_id string, day date, reading_time timestamp_ntz, actual_kw double, expected_kw double",
    by_day=True,
    lookup_by=("inverter_id", "reading_time"),
)


@dataclass(frozen=True)
class Dashboard:
    """Refreshes and queries the dashboard's serving tables in a store."""

    store: Store

    @classmethod
    def under(cls, output: Store) -> "Dashboard":
        """Return the dashboard stored in the ``dashboard`` subdirectory of ``output``."""
        return cls(output.within("dashboard"))

    def refresh(
        self,
        plants: DataFrame,
        summary: DataFrame,
        daily: DataFrame,
        flags: DataFrame,
        scored: DataFrame,
    ) -> None:
        """Rebuild all serving tables from plants, inverter summary, daily performance, flags and scored readings."""
        run_concurrently(
            self.store.spark,
            lambda: self.store.replace(
                PLANT_LIST, dashboard.list_plants(plants, summary)
            ),
            lambda: self.store.replace(
                PLANT_INVERTERS, dashboard.plant_inverters(summary)
            ),
            lambda: self.store.replace(
                PLANT_DAILY_ENERGY, dashboard.compute_plant_daily_energy(daily)
            ),
            lambda: self.store.replace(PLANT_FLAGS, dashboard.rank_plant_flags(flags)),
            lambda: self.store.replace(
                INVERTER_DAYS, dashboard.list_inverter_days(daily)
            ),
            lambda: self.store.replace(
                POWER_CURVES, dashboard.get_power_curves(scored)
            ),
        )

    def plants(self, plant_id: int | None = None) -> DataFrame:
        """Return summary metrics for all plants, or only for ``plant_id`` if given."""
        return (
            self.store.read(PLANT_LIST)
            if plant_id is None
            else self._of_plant(PLANT_LIST, plant_id)
        )

    def inverters(self, plant_id: int) -> DataFrame:
        """Return the plant's inverters, worst first."""
        return self._of_plant(PLANT_INVERTERS, plant_id)

    def daily_energy(self, plant_id: int) -> DataFrame:
        """Return the plant's actual and expected energy per day."""
        return self._of_plant(PLANT_DAILY_ENERGY, plant_id)

    def flags(self, plant_id: int) -> DataFrame:
        """Return the plant's flagged days, largest loss first."""
        return self._of_plant(PLANT_FLAGS, plant_id)

    def days(self, inverter_id: str) -> DataFrame:
        """Return the days for which the inverter has a power curve, in ascending order."""
        return dashboard.list_inverter_days(self.store.read(INVERTER_DAYS), inverter_id)

    def curve(self, inverter_id: str, day: date) -> DataFrame:
        """Return the inverter's actual and expected power curve for ``day``."""
        return dashboard.inverter_day_detail(
            self.store.read(POWER_CURVES, [day]), inverter_id, day
        )

    def _of_plant(self, table: Table, plant_id: int) -> DataFrame:
        return (
            self.store.read(table)
            .filter(col("plant_id") == plant_id)
            .orderBy(*table.lookup_by)
        )


def refresh_dashboard(
    store: Store, output: Store, settings: Settings = DEFAULTS
) -> Dashboard:
    """Refresh the dashboard under ``output`` from the tables that the model and flagging jobs published there.

    Raises ``StaleOutputError`` if either job's output is out of date.
    """
    get_model_lineage(store, output).require_current()
    get_flag_lineage(output).require_current()
    fleet_dashboard = Dashboard.under(output)
    published = [
        output.read(table)
        for table in (INVERTER_SUMMARY, DAILY_PERFORMANCE, FLAGGED_DAYS)
    ]
    fleet_dashboard.refresh(
        store.read(PLANTS),
        *published,
        read_scored_readings(store, output, settings).filter("scored"),
    )
    return fleet_dashboard
