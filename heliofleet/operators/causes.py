"""Break down the energy losses of running inverters into recoverable and unrecoverable causes."""

from pyspark.sql import DataFrame

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.operators.readings import prepare_inverter_day_grouping
from heliofleet.settings import DEFAULTS, Settings

# Readings within this relative tolerance count as equal. A plateau is three consecutive equal readings over which the
# relative change in expected power is at least CHANGE_THRESHOLD.
PLATEAU_TOLERANCE = 0.001
CHANGE_THRESHOLD = 0.01
# A power limit must appear as a flat top on at least this fraction of the days with enough irradiation to reach it.
MIN_FLAT_DAY_SHARE = 0.25


def detect_power_limits(scored: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return ``ceiling_kw`` for each inverter that reaches a power limit.

    A day has a flat top if at most one reading, a possible spike, exceeds its highest plateau. The limit is the median
    flat-top power. Noise can produce one plateau but won't repeat it at the same level, so at least two plateaus are
    required at the limit. The peak of a smooth curve is not a plateau, because expected power is also flat there.
    """
    readings, day_keys = prepare_inverter_day_grouping(
        _filter_valid_readings(scored, settings)
    )
    day_window = f"PARTITION BY {', '.join(day_keys)} ORDER BY reading_time"
    last_three = f"OVER ({day_window} ROWS 2 PRECEDING)"
    is_plateau = (
        f"count(*) {last_three} = 3 AND ac_power > 0 AND min(ac_power) {last_three} >= {1 - PLATEAU_TOLERANCE}D * max(ac_power) {last_three} "
        f"AND min(expected_ac) {last_three} <= {1 - CHANGE_THRESHOLD}D * max(expected_ac) {last_three}"
    )
    previous_max = f"max(ac_power) OVER ({day_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_at_limit = _is_at_level("flat_top", "ceiling_kw")
    return (
        readings.selectExpr(
            *day_keys,
            f"if({is_plateau}, ac_power, NULL) AS plateau",
            f"least(ac_power, nvl({previous_max}, 0)) AS matched_kw",
        )
        .selectExpr(
            "*", f"max(plateau) OVER (PARTITION BY {', '.join(day_keys)}) AS highest"
        )
        .groupBy(*day_keys)
        .agg(
            *alias_exprs(
                second_highest_kw="max(matched_kw)",
                flat_top=f"if(max(plateau) >= {1 - PLATEAU_TOLERANCE}D * max(matched_kw), max(plateau), NULL)",
                n_plateaus=f"count_if({_is_at_level('plateau', 'highest')})",
            )
        )
        .selectExpr(
            "*",
            "percentile_disc(0.5) WITHIN GROUP (ORDER BY flat_top) OVER (PARTITION BY inverter_id) AS ceiling_kw",
        )
        .filter(f"second_highest_kw >= {1 - 2 * PLATEAU_TOLERANCE}D * ceiling_kw")
        .groupBy("inverter_id", "ceiling_kw")
        .agg(
            *alias_exprs(
                share=f"count_if({is_at_limit}) / count(*)",
                n_plateaus=f"sum(if({is_at_limit}, n_plateaus, 0))",
            )
        )
        .filter(f"share >= {MIN_FLAT_DAY_SHARE}D AND n_plateaus > 1")
        .select("inverter_id", "ceiling_kw")
    )


def loss_causes(scored: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each inverter's unrounded energy by cause, from readings with valid power, expected power and temperature.

    ``scored`` must include ``ceiling_kw``, null for inverters without a limit. Unclipped output is estimated from the
    inverter's own ratio that day on readings between half the limit and the limit, so underperformance is not mistaken
    for clipping. Days without such readings fall back to the highest ratio among their clipped readings.

    Only clipped readings are needed individually. The rest are aggregated per day before any sort.
    """
    readings, day_keys = prepare_inverter_day_grouping(
        _filter_valid_readings(scored, settings)
    )
    is_clipped = _is_at_level("ac_power", "ceiling_kw")
    is_baseline = f"ac_power > ceiling_kw / 2 AND ac_power < {1 - PLATEAU_TOLERANCE}D * ceiling_kw"
    clipped_cols = alias_exprs(
        clipped_ac=f"if({is_clipped}, ac_power, NULL)",
        clipped_model=f"if({is_clipped}, expected_ac, NULL)",
    )
    partial_sums = readings.groupBy(*day_keys, "ceiling_kw", *clipped_cols).agg(
        *alias_exprs(
            n_clipped=f"count_if({is_clipped})",
            free_ac_sum=f"sum(if({is_baseline}, ac_power, NULL))",
            free_model_sum=f"sum(if({is_baseline}, expected_ac, NULL))",
            rated_sum=f"sum(expected_ac * irradiation / {solar.unit_output(settings)})",
            model_sum="sum(expected_ac)",
            down_model_sum="sum(if(status = 'down', expected_ac, 0))",
            ac_sum="sum(ac_power)",
        )
    )
    # ceiling_kw is constant per inverter. Partitioning by it lets filters on it be pushed down through the window.
    day_window = f"OVER (PARTITION BY {', '.join(day_keys)}, ceiling_kw)"
    baseline_ratio = f"""nvl(
        sum(free_ac_sum) {day_window} / sum(free_model_sum) {day_window}, max(clipped_ac / clipped_model) {day_window})"""
    return (
        partial_sums.selectExpr(
            "*",
            f"n_clipped * greatest({baseline_ratio} * clipped_model - clipped_ac, 0) AS cut_off",
        )
        .groupBy("plant_id", "inverter_id", "ceiling_kw")
        .agg(
            *alias_exprs(
                rated_kwh=solar.energy_kwh("sum(rated_sum)", settings),
                expected_kwh=solar.energy_kwh("sum(model_sum)", settings),
                downtime_kwh=solar.energy_kwh("sum(down_model_sum)", settings),
                hours_clipped=solar.duration_hours("sum(n_clipped)", settings),
                clipping_kwh=solar.energy_kwh("sum(cut_off)", settings),
                actual_kwh=solar.energy_kwh("sum(ac_sum)", settings),
            )
        )
    )


def inverter_clipping(causes: DataFrame) -> DataFrame:
    """Return the power limit, hours clipped and clipping loss for each inverter that reaches a limit."""
    return causes.filter("ceiling_kw IS NOT NULL AND hours_clipped > 0").select(
        "plant_id", "inverter_id", "ceiling_kw", "hours_clipped", "clipping_kwh"
    )


def plant_loss_waterfall(causes: DataFrame) -> DataFrame:
    """Build each plant's loss waterfall, from energy at rated panel temperature to actual energy.

    Heat, downtime, clipping and other losses sum to the difference. The heat loss is negative in cold conditions.
    """
    return causes.groupBy("plant_id").agg(
        *alias_exprs(
            rated_kwh="sum(rated_kwh)",
            heat_kwh="sum(rated_kwh - expected_kwh)",
            downtime_kwh="sum(downtime_kwh)",
            clipping_kwh="sum(clipping_kwh)",
            other_kwh="sum(expected_kwh - downtime_kwh - clipping_kwh - actual_kwh)",
            actual_kwh="sum(actual_kwh)",
        )
    )


def _filter_valid_readings(scored: DataFrame, settings: Settings) -> DataFrame:
    return scored.filter(
        f"ac_power IS NOT NULL AND expected_ac > 0 AND {solar.has_plausible_temp(settings)}"
    )


def _is_at_level(power: str, level: str) -> str:
    return f"(abs({power} - {level}) <= {PLATEAU_TOLERANCE}D * {level})"
