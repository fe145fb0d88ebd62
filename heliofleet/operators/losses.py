"""Performance ratios, flagged days and energy loss breakdowns.

Published figures depend on the order of rounding. Ratios use unrounded energy, flags test the rounded ratio,
and plant totals sum the inverters' rounded values so that they reconcile with the published tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.rounding import round_half_up
from heliofleet.operators.model import INVERTER_DAY
from heliofleet.scaling.joins import join_lookup
from heliofleet.settings import DEFAULTS, Settings

DAY_RATIO = solar.performance_ratio("actual_kwh", "expected_kwh")
PERIOD_PERFORMANCE_AGGS = {
    "actual_kwh": round_half_up("sum(actual_kwh)"),
    "expected_kwh": round_half_up("sum(expected_kwh)"),
    "performance_ratio": solar.performance_ratio(
        "sum(actual_kwh)", "sum(expected_kwh)"
    ),
}
PERIOD_LOSS_AGGS = {
    "lost_kwh": round_half_up("sum(lost_kwh)"),
    "lost_to_downtime_kwh": round_half_up("sum(lost_to_downtime_kwh)"),
    "availability_pct": round_half_up(
        solar.availability_pct("sum(n_down)", "sum(n_sunlit)"), 1
    ),
}
DOWNTIME_SHARE = "try_divide(100 * sum(lost_to_downtime_kwh), sum(lost_kwh))"
WORST_RATIO_ORDER = ["performance_ratio", "inverter_id"]


def daily_energy(totals: DataFrame) -> DataFrame:
    """Return each inverter's unrounded actual energy, expected energy and downtime hours per day."""
    return totals.selectExpr(*INVERTER_DAY, "actual_kwh", "expected_kwh", "hours_down")


def daily_ratios(totals: DataFrame) -> DataFrame:
    """Compute :func:`daily_performance` without the plant average, saving a pass when it is not needed."""
    return totals.selectExpr(
        *INVERTER_DAY,
        f"{round_half_up('actual_kwh')} AS actual_kwh",
        f"{round_half_up('expected_kwh')} AS expected_kwh",
        "hours_down",
        f"{DAY_RATIO} AS performance_ratio",
    )


def daily_performance(totals: DataFrame) -> DataFrame:
    """Return each inverter's daily energy and performance ratio, with its plant's unweighted mean ratio for that day.

    The mean is aggregated and joined back, since a window would put a large plant's whole day into one task.
    """
    return join_lookup(
        daily_ratios(totals), compute_plant_day_ratios(totals), ["day", "plant_id"]
    )


def compute_plant_day_ratios(totals: DataFrame) -> DataFrame:
    """Compute the unweighted mean inverter performance ratio per plant and day."""
    mean_ratio = round_half_up("avg(try_divide(actual_kwh, expected_kwh))", 3)
    return totals.groupBy("day", "plant_id").agg(
        *alias_exprs(plant_avg_ratio=mean_ratio)
    )


def flagged_days(daily: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter :func:`daily_performance` or :func:`daily_ratios` to days flagged for a low ratio, adding loss and reason."""
    return daily.filter(solar.is_flagged("performance_ratio", settings)).selectExpr(
        *INVERTER_DAY,
        *(
            name
            for name in ("performance_ratio", "plant_avg_ratio")
            if name in daily.columns
        ),
        "hours_down",
        "expected_kwh - actual_kwh AS lost_kwh",
        f"if({solar.is_downtime_day(settings)}, 'downtime', 'underperforming') AS reason",
    )


def inverter_summary(totals: DataFrame, **extra_aggs: str) -> DataFrame:
    """Summarise each inverter's energy, performance ratio, signed losses and availability over the whole period.

    Args:
        extra_aggs: Additional aggregate expressions over the inverter's daily totals, keyed by output column name.
    """
    return totals.groupBy("plant_id", "inverter_id").agg(
        *alias_exprs(**PERIOD_PERFORMANCE_AGGS, **PERIOD_LOSS_AGGS, **extra_aggs)
    )


def summarise_inverters_with_flags(
    totals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return :func:`inverter_summary` with each inverter's count of flagged days by reason."""
    is_flagged = solar.is_flagged(DAY_RATIO, settings)
    is_downtime = solar.is_downtime_day(settings)
    return inverter_summary(
        totals,
        downtime_days=f"count_if({is_flagged} AND {is_downtime})",
        underperforming_days=f"count_if({is_flagged} AND NOT {is_downtime})",
    )


def compute_plant_performance(totals: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute each plant's energy and performance ratio over the whole period, preceded by any ``extra_aggs`` columns."""
    return totals.groupBy("plant_id").agg(
        *alias_exprs(**extra_aggs, **PERIOD_PERFORMANCE_AGGS)
    )


def get_worst_inverters(summary: DataFrame, k: int = 10) -> DataFrame:
    """Return the fleet's ``k`` inverters with the lowest performance ratio. Null ratios rank worst."""
    return summary.orderBy(*WORST_RATIO_ORDER).limit(k)


def get_worst_inverter_energies(totals: DataFrame, k: int = 5) -> DataFrame:
    """Return the fleet's ``k`` inverters with the lowest performance ratio, without the loss and availability columns."""
    return get_worst_inverters(inverter_summary(totals).drop(*PERIOD_LOSS_AGGS), k)


def largest_loss_order() -> list[Column | str]:
    """Return the sort order for flagged days, largest loss first."""
    return [desc("lost_kwh"), "day", "inverter_id"]


def get_worst_days(flags: DataFrame, k: int = 10) -> DataFrame:
    """Return the fleet's ``k`` flagged inverter-days with the largest energy loss."""
    return flags.orderBy(*largest_loss_order()).limit(k)


def loss_by_plant(summary: DataFrame) -> DataFrame:
    """Compute each plant's lost energy and the share due to downtime. Losses are signed, so the share can exceed 100%."""
    return summary.groupBy("plant_id").agg(
        *alias_exprs(
            lost_kwh="sum(lost_kwh)",
            lost_to_downtime_kwh="sum(lost_to_downtime_kwh)",
            pct_from_downtime=round_half_up(DOWNTIME_SHARE, 1),
        )
    )


def aggregate_flags_by_reason(flags: DataFrame) -> DataFrame:
    """Count flagged inverter-days and sum their lost energy by plant and reason."""
    return flags.groupBy("plant_id", "reason").agg(
        *alias_exprs(flagged_days="count(*)", lost_kwh="sum(lost_kwh)")
    )


def fleet_findings(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarise each plant's performance ratio, lost energy, downtime share, availability, flags and worst inverter."""
    inverters = inverter_summary(
        totals,
        exact_actual="sum(actual_kwh)",
        exact_expected="sum(expected_kwh)",
        n_flagged=f"count_if({solar.is_flagged(DAY_RATIO, settings)})",
    )
    worst_inverter = f"min(struct({', '.join(WORST_RATIO_ORDER)}))"
    return inverters.groupBy("plant_id").agg(
        *alias_exprs(
            n_inverters="count(*)",
            performance_ratio=solar.performance_ratio(
                "sum(exact_actual)", "sum(exact_expected)"
            ),
            lost_kwh="sum(lost_kwh)",
            pct_from_downtime=round_half_up(DOWNTIME_SHARE, 1),
            avg_availability_pct="avg(availability_pct)",
            flagged_days="sum(n_flagged)",
            worst_inverter_id=f"{worst_inverter}.inverter_id",
            worst_ratio=f"{worst_inverter}.performance_ratio",
        )
    )
