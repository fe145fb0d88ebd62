"""Datasets for the plant dashboard. Omit ``plant`` to compute them for the whole fleet."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.times import DAY
from heliofleet.operators import losses
from heliofleet.scaling.running import with_rank


def compute_plant_kpis(summary: DataFrame, plant: int | None = None) -> DataFrame:
    """Compute each plant's four KPIs from its inverters' published values. Formatting is left to the UI."""
    return (
        _of_plant(summary, plant)
        .groupBy("plant_id")
        .agg(
            *alias_exprs(
                n_inverters="count(*)",
                performance_ratio="try_divide(sum(actual_kwh), sum(expected_kwh))",
                lost_kwh="sum(lost_kwh)",
                downtime_share_pct=losses.DOWNTIME_SHARE,
                avg_availability_pct="avg(availability_pct)",
            )
        )
    )


def list_plants(plants: DataFrame, summary: DataFrame) -> DataFrame:
    """Join ``plants`` with :func:`compute_plant_kpis`, keeping plants that have no scored readings."""
    return plants.join(compute_plant_kpis(summary), "plant_id", "left").fillna(
        {"n_inverters": 0}
    )


def plant_inverters(summary: DataFrame, plant: int | None = None) -> DataFrame:
    """Add ``rank_in_plant`` to the inverter summaries, lowest performance ratio first."""
    return with_rank(
        _of_plant(summary, plant),
        ["plant_id"],
        losses.WORST_RATIO_ORDER,
        "rank_in_plant",
    )


def compute_plant_daily_energy(daily: DataFrame, plant: int | None = None) -> DataFrame:
    """Compute each plant's daily actual and expected energy by summing its inverters' published values."""
    return (
        _of_plant(daily, plant)
        .groupBy("plant_id", "day")
        .agg(
            *alias_exprs(actual_kwh="sum(actual_kwh)", expected_kwh="sum(expected_kwh)")
        )
    )


def rank_plant_flags(flags: DataFrame, plant: int | None = None) -> DataFrame:
    """Add ``rank_in_plant`` to the flagged days, largest loss first."""
    return with_rank(
        _of_plant(flags, plant),
        ["plant_id"],
        losses.largest_loss_order(),
        "rank_in_plant",
    )


def list_inverter_days(daily: DataFrame, inverter_id: str | None = None) -> DataFrame:
    """List the days on which each inverter has a power curve. If ``inverter_id`` is given, filter to it and sort by day."""
    days = daily.select("inverter_id", "day")
    return (
        days
        if inverter_id is None
        else days.filter(col("inverter_id") == inverter_id).orderBy("day")
    )


def get_power_curves(scored: DataFrame) -> DataFrame:
    """Return actual and expected power for every daylight reading."""
    return scored.selectExpr(
        "plant_id",
        "inverter_id",
        f"{DAY} AS day",
        "reading_time",
        "ac_power AS actual_kw",
        "expected_ac AS expected_kw",
    )


def inverter_day_detail(curves: DataFrame, inverter_id: str, day: date) -> DataFrame:
    """Filter the output of :func:`get_power_curves` to one inverter and day, sorted by time."""
    day_curves = curves.filter(f"day = DATE'{day.isoformat()}'")
    return day_curves.filter(col("inverter_id") == inverter_id).orderBy("reading_time")


def get_default_selection(totals: DataFrame, plants: DataFrame) -> DataFrame:
    """Return the default selection for each plant in ``plants``: its worst inverter and that inverter's earliest day."""
    worst_inverter = f"min(struct({', '.join(losses.WORST_RATIO_ORDER)}, first_day))"
    return (
        losses.inverter_summary(totals, first_day="min(day)")
        .groupBy("plant_id")
        .agg(
            *alias_exprs(
                inverter_id=f"{worst_inverter}.inverter_id",
                day=f"{worst_inverter}.first_day",
            )
        )
        .join(plants, "plant_id", "left_semi")
        .drop("plant_id")
    )


def _of_plant(df: DataFrame, plant: int | None) -> DataFrame:
    return df if plant is None else df.filter(col("plant_id") == plant)
