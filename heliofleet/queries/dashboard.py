"""Dashboard queries for KPIs, rankings and power curves across all plants."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators import dashboard
from heliofleet.operators.readings import (
    prepare_inverter_day_grouping,
    get_daylight_readings,
)
from heliofleet.plans.dashboard import Dashboard
from heliofleet.plans.fleet import Fleet
from heliofleet.plans.serving import load_power_curves
from heliofleet.queries.losses import (
    DAILY_PERFORMANCE_SQL,
    FLAGGED_DAYS_SQL,
    INVERTER_SUMMARY_SQL,
    LARGEST_LOSS_FIRST_SQL,
    WORST_RATIO_FIRST_SQL,
)
from heliofleet.queries.model import SCORE_READINGS_SQL
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.store import Store
from heliofleet.tables import PLANTS


def plant_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the four KPIs for each plant with scored readings, even if it is missing from ``plants``."""
    return dashboard.compute_plant_kpis(
        Fleet.read(spark, data_dir, settings).inverter_summary
    )


PLANT_KPIS_SQL = f"""
    SELECT plant_id, count(*) AS n_inverters, sum(actual_kwh) / nullif(sum(expected_kwh), 0) AS performance_ratio,
           sum(s.lost_kwh) AS lost_kwh,
           100 * sum(lost_to_downtime_kwh) / nullif(sum(s.lost_kwh), 0) AS downtime_share_pct,
           avg(availability_pct) AS avg_availability_pct
    FROM ({INVERTER_SUMMARY_SQL}) s GROUP BY plant_id
"""


def dashboard_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh all dashboard tables and return the stored plant list with its KPIs."""
    store = Store(spark, data_dir)
    fleet = Fleet.of(store, settings)
    fleet_dashboard = Dashboard(Store.scratch(spark))
    fleet_dashboard.refresh(
        store.read(PLANTS),
        fleet.inverter_summary,
        fleet.daily_performance,
        fleet.flagged_days,
        fleet.scored,
    )
    return fleet_dashboard.plants()


PLANT_LIST_SQL = f"""
    SELECT * REPLACE (coalesce(n_inverters, 0) AS n_inverters) FROM plants LEFT JOIN ({PLANT_KPIS_SQL}) USING (plant_id)
"""


def plant_inverters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each plant's inverters by performance ratio, worst first."""
    return dashboard.plant_inverters(
        Fleet.read(spark, data_dir, settings).inverter_summary
    )


PLANT_INVERTERS_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY plant_id {WORST_RATIO_FIRST_SQL}) AS rank_in_plant
    FROM ({INVERTER_SUMMARY_SQL})
"""


def plant_daily_energy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute actual and expected energy per plant and day."""
    return dashboard.compute_plant_daily_energy(
        Fleet.read(spark, data_dir, settings).daily_ratios
    )


PLANT_DAILY_ENERGY_SQL = f"SELECT plant_id, day, sum(COLUMNS('_kwh$')) FROM ({DAILY_PERFORMANCE_SQL}) GROUP BY ALL"


def plant_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each plant's flagged days by energy loss, largest first."""
    return dashboard.rank_plant_flags(
        Fleet.read(spark, data_dir, settings).flagged_days
    )


PLANT_FLAGS_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY plant_id {LARGEST_LOSS_FIRST_SQL}) AS rank_in_plant
    FROM ({FLAGGED_DAYS_SQL})
"""


def inverter_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the days for which each inverter has a power curve."""
    fleet = Fleet.read(spark, data_dir, settings)
    daylight, group_keys = prepare_inverter_day_grouping(
        get_daylight_readings(
            fleet.generation, fleet.inverters, fleet.weather, settings
        )
    )
    return dashboard.list_inverter_days(daylight.select(*group_keys).distinct())


INVERTER_DAYS_SQL = f"SELECT inverter_id, day FROM ({DAILY_PERFORMANCE_SQL})"


def inverter_day_detail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return actual and expected power curves for the worst inverter's earliest day, per plant in ``plants``."""
    store = Store(spark, data_dir)
    fleet = Fleet.of(store, settings)
    selection = dashboard.get_default_selection(fleet.day_totals, store.read(PLANTS))
    return load_power_curves(store, fleet.capacity, selection, settings)


OPENING_CURVES_SQL = f"""
    SELECT plant_id, inverter_id, reading_time::DATE AS day, reading_time,
           ac_power AS actual_kw, expected_ac AS expected_kw
    FROM ({SCORE_READINGS_SQL})
    WHERE plant_id IN (SELECT plant_id FROM plants)
      AND inverter_id IN (SELECT inverter_id FROM ({PLANT_INVERTERS_SQL}) WHERE rank_in_plant = 1)
    QUALIFY day = min(day) OVER (PARTITION BY inverter_id)
"""
