"""Performance trends, peer comparisons and rollups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.operators.model import INVERTER_DAY
from heliofleet.scaling.joins import join_lookup
from heliofleet.settings import DEFAULTS, Settings

# Window partitions stay small: one row per calendar day, regardless of how many readings the inverter has.
INVERTER_DAY_WINDOW = "PARTITION BY inverter_id ORDER BY unix_date(day)"


def find_flag_streaks(flags: DataFrame) -> DataFrame:
    """Find consecutive flagged days per inverter, to distinguish persistent faults from one-off bad days."""
    return (
        flags.selectExpr(
            "*", f"unix_date(day) - row_number() OVER ({INVERTER_DAY_WINDOW}) AS streak"
        )
        .groupBy("plant_id", "inverter_id", "streak")
        .agg(
            *alias_exprs(
                first_day="min(day)",
                last_day="max(day)",
                n_days="count(*)",
                downtime_days="count_if(reason = 'downtime')",
                lost_kwh="sum(lost_kwh)",
            )
        )
        .drop("streak")
    )


def compare_with_peers(daily: DataFrame) -> DataFrame:
    """Compare each inverter's daily performance ratio with the other inverters in its plant.

    The comparison cancels out any error in their shared capacity estimate. Ranks and the exact median are computed
    from a histogram per plant and day, which stays small for any number of inverters as ratios have three decimals.
    """
    rows_with_ratio = daily.filter("performance_ratio IS NOT NULL")
    keys = ["day", "plant_id", "performance_ratio"]
    peer_window = "PARTITION BY day, plant_id"
    lower_median = (
        f"min(if(2 * up_to >= size, performance_ratio, NULL)) OVER ({peer_window})"
    )
    upper_median = (
        f"min(if(2 * up_to > size, performance_ratio, NULL)) OVER ({peer_window})"
    )
    peer_stats = (
        rows_with_ratio.groupBy(*keys)
        .count()
        .selectExpr(
            *keys,
            f"sum(count) OVER ({peer_window} ORDER BY performance_ratio) AS up_to",
            f"sum(count) OVER ({peer_window}) AS size",
        )
        .selectExpr(
            *keys,
            "size - 1 AS n_peers",
            "size - up_to AS peers_better",
            f"({lower_median} + {upper_median}) / 2 AS plant_median_ratio",
        )
    )
    return join_lookup(rows_with_ratio, peer_stats, keys, "inner").selectExpr(
        *INVERTER_DAY,
        "performance_ratio",
        "n_peers",
        "peers_better",
        "plant_median_ratio",
        "try_divide(performance_ratio, plant_median_ratio) AS relative_ratio",
    )


def compute_rolling_performance(day_totals: DataFrame) -> DataFrame:
    """Compute each inverter's energy, downtime and performance ratio over a trailing window of 7 calendar days."""
    window_7d = f"OVER ({INVERTER_DAY_WINDOW} RANGE 6 PRECEDING)"
    return day_totals.selectExpr(
        *INVERTER_DAY,
        f"count(*) {window_7d} AS n_days",
        *(
            f"sum({name}) {window_7d} AS {name}_7d"
            for name in ("actual_kwh", "expected_kwh", "hours_down")
        ),
    ).selectExpr("*", "try_divide(actual_kwh_7d, expected_kwh_7d) AS ratio_7d")


def compute_energy_rollup(day_totals: DataFrame) -> DataFrame:
    """Aggregate energy, performance ratio and availability at plant and fleet level, by month and overall."""
    additive_cols = ("actual_kwh", "expected_kwh", "hours_down", "n_down", "n_sunlit")
    monthly_totals = day_totals.groupBy(
        "plant_id", "inverter_id", *alias_exprs(month_start="trunc(day, 'MONTH')")
    ).agg(*alias_exprs(**{name: f"sum({name})" for name in additive_cols}))
    metrics = {
        "n_inverters": "count(DISTINCT inverter_id)",
        "actual_kwh": "sum(actual_kwh)",
        "expected_kwh": "sum(expected_kwh)",
        "performance_ratio": "try_divide(sum(actual_kwh), sum(expected_kwh))",
        "hours_down": "sum(hours_down)",
        "availability_pct": solar.availability_pct("sum(n_down)", "sum(n_sunlit)"),
    }
    grain = "if(plant_id IS NULL, 'fleet', 'plant') || if(month_start IS NULL, '', '_month')"
    return (
        monthly_totals.cube("plant_id", "month_start")
        .agg(*alias_exprs(**metrics))
        .selectExpr(f"{grain} AS grain", "plant_id", "month_start", *metrics)
    )


def compute_hourly_loss_profile(
    scored: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each inverter's energy loss by hour of day and cause.

    Shading, clipping and recurring trips each occur at characteristic hours.
    """
    return (
        scored.filter("ac_power IS NOT NULL AND expected_ac IS NOT NULL")
        .groupBy(
            "plant_id", "inverter_id", *alias_exprs(hour_of_day="hour(reading_time)")
        )
        .agg(
            *alias_exprs(
                n_readings="count(*)",
                actual_kwh=solar.energy_kwh("sum(ac_power)", settings),
                expected_kwh=solar.energy_kwh("sum(expected_ac)", settings),
                downtime_loss_kwh=solar.energy_kwh(
                    "sum(if(status = 'down', expected_ac, 0))", settings
                ),
                running_loss_kwh=solar.energy_kwh(
                    "sum(if(status = 'down', 0, expected_ac - ac_power))", settings
                ),
            )
        )
    )


def sweep_flag_thresholds(
    daily: DataFrame,
    settings: Settings = DEFAULTS,
    thresholds_pct: Sequence[int] = range(50, 100, 5),
) -> DataFrame:
    """Compute the flagged days, flagged inverters and lost energy per plant for each candidate threshold."""
    is_flagged = "performance_ratio < threshold_pct / 100"
    return (
        daily.selectExpr(
            "*",
            f"explode(array({', '.join(map(str, thresholds_pct))})) AS threshold_pct",
        )
        .groupBy(
            "plant_id",
            "threshold_pct",
            *alias_exprs(caught_inverter=f"if({is_flagged}, inverter_id, NULL)"),
        )
        .agg(
            *alias_exprs(
                flagged_days=f"count_if({is_flagged})",
                downtime_days=f"count_if({is_flagged} AND {solar.is_downtime_day(settings)})",
                lost_kwh=f"sum(if({is_flagged}, expected_kwh - actual_kwh, 0))",
            )
        )
        .groupBy("plant_id", "threshold_pct")
        .agg(
            *alias_exprs(
                flagged_days="sum(flagged_days)",
                downtime_days="sum(downtime_days)",
                flagged_inverters="count(caught_inverter)",
                lost_kwh="sum(lost_kwh)",
            )
        )
    )
