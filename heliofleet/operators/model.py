"""Expected-power model: calibrate a capacity per plant and score readings against it.

The data has no nameplate ratings, so capacity is estimated as a high quantile of the capacity implied by running
inverters under high irradiation. Expected power is that capacity times the *unit output*, which depends only on the
weather. Because the model is linear in capacity, daily metrics can be aggregated first and scaled afterwards.
:func:`day_sums` uses this to support calibration and all daily analyses with a single pass over the readings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.frames import union_all
from heliofleet.operators.readings import (
    prepare_inverter_day_grouping,
    get_daylight_readings,
    label_readings,
)
from heliofleet.scaling import limits
from heliofleet.scaling.checkpoints import Measured, checkpoint, scratch_table
from heliofleet.scaling.joins import SHARD, join_lookup
from heliofleet.scaling.quantiles import exact_quantile
from heliofleet.settings import DEFAULTS, Settings

INVERTER_DAY = ["day", "plant_id", "inverter_id"]


def compute_implied_capacity(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select calibration readings (running inverters under high irradiation) and add their implied capacity."""
    return (
        readings.filter(solar.is_high_irradiation(settings))
        .selectExpr("*", f"{solar.implied_capacity(settings)} AS implied_kw")
        .filter("implied_kw IS NOT NULL")
    )


def fit_capacity(
    calibration: DataFrame,
    settings: Settings = DEFAULTS,
    keys: tuple[str, ...] = ("plant_id",),
) -> DataFrame:
    """Compute the exact capacity quantile of ``implied_kw`` by ``keys``. ``calibration`` is scanned more than once."""
    quantiles = exact_quantile(
        calibration, keys, "implied_kw", settings.capacity_quantile
    )
    return quantiles.selectExpr(
        *keys, "n_values AS n_readings", "quantile AS capacity_kw"
    )


def estimate_plant_capacity(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate one pooled inverter capacity per plant. Plants without high-irradiation readings get no estimate."""
    return fit_capacity(
        checkpoint(
            compute_implied_capacity(readings, settings).select(
                "plant_id", "implied_kw"
            )
        ),
        settings,
    )


def inverter_capacity(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare each inverter's capacity with its plant's to identify smaller or consistently underperforming units."""
    calibration = checkpoint(
        compute_implied_capacity(readings, settings).select(
            "plant_id", "inverter_id", "implied_kw"
        )
    )
    plant_capacities = fit_capacity(calibration, settings).selectExpr(
        "plant_id", "capacity_kw AS plant_capacity_kw"
    )
    inverter_capacities = fit_capacity(
        calibration, settings, ("plant_id", "inverter_id")
    )
    return join_lookup(inverter_capacities, plant_capacities, ["plant_id"]).selectExpr(
        "*", "try_divide(capacity_kw, plant_capacity_kw) AS relative_capacity"
    )


def compute_expected_power(
    weather: DataFrame, capacity: DataFrame | Measured, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daylight weather rows with ``expected_ac``, the expected power of a single inverter at the plant."""
    daylight = join_lookup(
        weather.filter(solar.IS_DAYLIGHT),
        capacity,
        ["plant_id"],
        spread_by="reading_time",
    )
    return daylight.selectExpr(
        *weather.columns, f"capacity_kw * {solar.unit_output(settings)} AS expected_ac"
    )


def score_readings(
    generation: DataFrame,
    inverters: DataFrame,
    weather: DataFrame,
    capacity: DataFrame | Measured,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return daylight readings with ``expected_ac``, which is null if capacity or module temperature is missing.

    The model is applied to the weather before the join, so the readings are never shuffled by plant alone.
    """
    return label_readings(
        generation,
        inverters,
        compute_expected_power(weather, capacity, settings),
        settings,
    )


def join_expected_power(
    generation: DataFrame,
    inverters: DataFrame,
    weather: DataFrame,
    performance: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return daylight readings with ``expected_ac`` from ``performance`` and a ``scored`` flag for matched rows.

    If ``performance`` is too large to broadcast, it is unioned with ``generation`` before the joins. The partitioning
    from the weather join can then be reused for the expected-power lookup and the daily aggregation.
    """
    if limits.is_auto_broadcast(performance):
        performance_lookup = broadcast(performance.selectExpr("*", "true AS scored"))
        readings = get_daylight_readings(generation, inverters, weather, settings)
        return readings.join(
            performance_lookup, ["reading_time", "inverter_id"], "left"
        ).fillna({"scored": False})
    union_inputs = [
        generation.selectExpr(
            "reading_time", "inverter_id", "ac_power", "true AS measured"
        ),
        performance.selectExpr(
            "reading_time",
            "inverter_id",
            "expected_ac AS stored_ac",
            "false AS measured",
        ),
    ]
    combined, group_keys = prepare_inverter_day_grouping(
        get_daylight_readings(union_all(union_inputs), inverters, weather, settings)
    )
    reading_window = f"OVER (PARTITION BY reading_time, {', '.join(group_keys)})"
    score_cols = alias_exprs(
        expected_ac=f"max(stored_ac) {reading_window}",
        scored=f"NOT min(measured) {reading_window}",
    )
    return (
        combined.select("*", *score_cols)
        .filter("measured")
        .drop("measured", "stored_ac")
    )


def day_sums(
    readings: DataFrame, settings: Settings = DEFAULTS, with_calibration: bool = False
) -> DataFrame:
    """Aggregate daylight readings into additive sums per inverter and day. Modelled sums are per kW of capacity.

    Args:
        with_calibration: Add ``implied_kw``, an array of the day's implied capacities. An inverter has at most one
            reading per second, so the array size is bounded.
    """
    sum_exprs = _build_sum_exprs(solar.unit_output(settings), settings)
    if with_calibration:
        sum_exprs["implied_kw"] = f"collect_list({solar.implied_capacity(settings)})"
    return _aggregate_by_day(readings.filter(solar.IS_DAYLIGHT), sum_exprs)


def estimate_capacity_from_day_sums(
    daily_sums: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate capacity like :func:`estimate_plant_capacity`, from stored :func:`day_sums` with calibration data."""
    return fit_capacity(
        daily_sums.selectExpr("plant_id", "explode(implied_kw) AS implied_kw"), settings
    )


def day_totals(
    daily_sums: DataFrame, capacity: DataFrame | Measured, settings: Settings = DEFAULTS
) -> DataFrame:
    """Scale daily sums by plant capacity to produce the daily totals used by the loss and trend operators.

    Adds the columns of ``capacity`` and the unrounded metrics ``actual_kwh``, ``expected_kwh``, ``hours_down``,
    ``lost_kwh`` and ``lost_to_downtime_kwh``.
    """
    return _compute_totals(
        join_lookup(daily_sums, capacity, ["plant_id"]), "capacity_kw", settings
    )


def compute_day_totals_from_scored(
    scored: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the :func:`day_totals` metrics from readings that already have ``expected_ac``."""
    return _compute_totals(
        _aggregate_by_day(scored, _build_sum_exprs("expected_ac", settings)),
        "1",
        settings,
    )


def score_with_stored_capacity(
    readings: DataFrame, stored_capacity: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily energy for new readings using previously fitted capacities, so published history stays valid.

    Only plants without a stored capacity are calibrated on the new readings.
    """
    daily_sums = scratch_table(day_sums(readings, settings, with_calibration=True))
    capacity = (
        stored_capacity.selectExpr("plant_id", "capacity_kw AS stored_kw")
        .join(estimate_capacity_from_day_sums(daily_sums, settings), "plant_id", "full")
        .selectExpr(
            "plant_id",
            "if(stored_kw IS NULL, 'feed', 'stored') AS capacity_source",
            "coalesce(stored_kw, capacity_kw) AS capacity_kw",
        )
    )
    return day_totals(daily_sums, capacity, settings).selectExpr(
        *INVERTER_DAY,
        "coalesce(capacity_source, 'none') AS capacity_source",
        "capacity_kw",
        "actual_kwh",
        "expected_kwh",
        "hours_down",
    )


def _build_sum_exprs(model_expr: str, settings: Settings) -> dict[str, str]:
    """Build the daily aggregates. Each sum ignores nulls; ``paired_*`` sums require both actual and modelled power."""
    return {
        "n_scored": "count(*)",
        "n_sunlit": f"count_if({solar.is_sunlit_reading(settings)})",
        "n_down": "count_if(status = 'down')",
        "ac_sum": "sum(ac_power)",
        "model_sum": f"sum({model_expr})",
        "paired_ac_sum": f"sum(if({model_expr} IS NULL, NULL, ac_power))",
        "paired_model_sum": f"sum(if(ac_power IS NULL, NULL, {model_expr}))",
        "down_model_sum": f"sum(if(status = 'down', {model_expr}, NULL))",
    }


def _aggregate_by_day(readings: DataFrame, sum_exprs: dict[str, str]) -> DataFrame:
    readings_with_day, group_keys = prepare_inverter_day_grouping(readings)
    return (
        readings_with_day.groupBy(*group_keys)
        .agg(*alias_exprs(**sum_exprs))
        .drop(SHARD)
    )


def _compute_totals(daily_sums: DataFrame, scale: str, settings: Settings) -> DataFrame:
    downtime_loss = solar.energy_kwh(f"{scale} * down_model_sum", settings)
    return daily_sums.selectExpr(
        "*",
        f"{solar.energy_kwh('ac_sum', settings)} AS actual_kwh",
        f"{solar.energy_kwh(f'{scale} * model_sum', settings)} AS expected_kwh",
        f"{solar.duration_hours('n_down', settings)} AS hours_down",
        f"{solar.energy_kwh(f'{scale} * paired_model_sum - paired_ac_sum', settings)} AS lost_kwh",
        f"coalesce({downtime_loss}, if(n_down < n_scored, 0D, NULL)) AS lost_to_downtime_kwh",
    )
