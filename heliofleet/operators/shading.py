"""Persistent shading detection: hours of the day when an inverter consistently performs below its own baseline."""

from pyspark.sql import DataFrame

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.operators.readings import prepare_inverter_day_grouping
from heliofleet.scaling.checkpoints import scratch_table
from heliofleet.scaling.joins import join_lookup
from heliofleet.scaling.quantiles import exact_quantile
from heliofleet.settings import DEFAULTS, Settings

INVERTER_HOUR_KEYS = ["inverter_id", "hour"]
SHADING_RUN_KEYS = ["plant_id", "inverter_id", "run"]


def detect_inverter_shading(
    scored: DataFrame,
    settings: Settings = DEFAULTS,
    max_share: float = 0.75,
    min_days: int = 5,
) -> DataFrame:
    """Return one row per inverter and run of consecutive shaded hours, with its median share and energy loss.

    For a running inverter, a reading's ``share`` is its actual-to-expected power ratio normalized by that day's median
    ratio, so uniform underperformance is not reported as shading. An hour is shaded if it has readings on at least
    ``min_days`` days and their exact median share is below ``max_share``.
    """
    readings, group_keys = prepare_inverter_day_grouping(
        scored.filter(
            f"{solar.is_sunlit_reading(settings)} AND ac_power > 0 AND expected_ac > 0"
        )
    )
    with_baseline = readings.selectExpr(
        "*",
        f"median(ac_power / expected_ac) OVER (PARTITION BY {', '.join(group_keys)}) AS level",
    )
    normalized = scratch_table(
        with_baseline.select(
            "plant_id",
            "inverter_id",
            "day",
            *alias_exprs(
                hour="hour(reading_time)",
                share="try_divide(ac_power / expected_ac, level)",
            ),
            *alias_exprs(short_kw="level * expected_ac - ac_power"),
        )
    )
    eligible_hours = (
        normalized.groupBy(*INVERTER_HOUR_KEYS)
        .agg(*alias_exprs(n_days="count(DISTINCT day)"))
        .filter(f"n_days >= {min_days}")
    )
    runs = (
        exact_quantile(normalized, INVERTER_HOUR_KEYS, "share", 0.5)
        .filter(f"quantile < {max_share}D")
        .join(eligible_hours, INVERTER_HOUR_KEYS, "left_semi")
        .selectExpr(
            *INVERTER_HOUR_KEYS,
            "hour - row_number() OVER (PARTITION BY inverter_id ORDER BY hour) AS run",
        )
    )
    shaded_readings = scratch_table(
        join_lookup(normalized, runs, INVERTER_HOUR_KEYS, "inner", spread_by="day")
    )
    return (
        shaded_readings.groupBy(*SHADING_RUN_KEYS)
        .agg(
            *alias_exprs(
                first_hour="min(hour)",
                last_hour="max(hour)",
                n_days="count(DISTINCT day)",
            ),
            *alias_exprs(shade_kwh=solar.energy_kwh("sum(short_kw)", settings)),
        )
        .join(
            exact_quantile(shaded_readings, SHADING_RUN_KEYS, "share", 0.5),
            SHADING_RUN_KEYS,
        )
        .selectExpr(
            *SHADING_RUN_KEYS[:2],
            "first_hour",
            "last_hour",
            "n_days",
            "quantile AS median_share",
            "shade_kwh",
        )
    )
