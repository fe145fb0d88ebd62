"""Least-squares fits per plant or inverter, solved in closed form from aggregates to avoid collecting any group."""

from pyspark.sql import DataFrame

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.operators.model import compute_implied_capacity
from heliofleet.scaling.checkpoints import checkpoint
from heliofleet.scaling.joins import join_lookup
from heliofleet.settings import DEFAULTS, Settings


def fit_plant_model(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit each plant's capacity and temperature coefficient to its calibration readings and report the RMSE.

    Dividing the model by irradiation gives a linear regression on temperature, weighted by irradiation squared. Means,
    centred moments and residuals each take one pass over the plant's timestamps, which is numerically stable when
    temperatures barely vary or the fit is nearly perfect. All three values are null if there is no unique solution.
    """
    timestamp_stats = checkpoint(
        compute_implied_capacity(readings, settings)
        .filter(solar.has_plausible_temp(settings))
        .groupBy("plant_id", "reading_time", "irradiation", "module_temp")
        .agg(
            *alias_exprs(
                n="count(*)",
                mean_ac="avg(ac_power)",
                scatter="var_pop(ac_power) * count(*)",
            )
        )
        .selectExpr(
            "plant_id",
            "reading_time",
            "n",
            "scatter",
            "n * irradiation * irradiation AS w",
            f"module_temp - {settings.rated_temp}D AS x",
            "mean_ac / irradiation AS y",
        )
    )

    def add_aggregates(plant_stats: DataFrame, **agg_exprs: str) -> DataFrame:
        joined_df = join_lookup(
            timestamp_stats, plant_stats, ["plant_id"], spread_by="reading_time"
        )
        return joined_df.groupBy(*plant_stats.columns).agg(*alias_exprs(**agg_exprs))

    means = timestamp_stats.groupBy("plant_id").agg(
        *alias_exprs(mean_x="sum(w * x) / sum(w)", mean_y="sum(w * y) / sum(w)")
    )
    slope = (
        "try_divide(sum(w * (x - mean_x) * (y - mean_y)), sum(w * pow(x - mean_x, 2)))"
    )
    slopes = add_aggregates(means, slope=f"if(min(x) < max(x), {slope}, NULL)")
    fits = add_aggregates(
        slopes,
        n_readings="sum(n)",
        squares="sum(scatter + w * pow(y - mean_y - slope * (x - mean_x), 2))",
    )
    # The temperature coefficient is undefined when capacity is zero within rounding error.
    intercept = "mean_y - slope * mean_x"
    return fits.selectExpr(
        "*",
        f"if(abs({intercept}) > 1e-12 * abs(mean_y), {intercept}, NULL) AS capacity_kw",
    ).selectExpr(
        "plant_id",
        "n_readings",
        "capacity_kw",
        "slope / capacity_kw AS temp_coeff",
        "if(capacity_kw IS NULL, NULL, sqrt(squares / n_readings)) AS rmse_kw",
    )


def impute_module_temp(weather: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Impute missing or implausible module temperatures by regressing temperature rise on irradiation per plant."""
    complete_df = weather.dropna(subset=["ambient_temp", "irradiation"])
    is_plausible = solar.has_plausible_temp(settings)
    regression_args = "module_temp - ambient_temp, irradiation"
    fits = (
        complete_df.filter(is_plausible)
        .groupBy("plant_id")
        .agg(
            *alias_exprs(
                n_training="count(*)",
                slope=f"if(min(irradiation) < max(irradiation), regr_slope({regression_args}), NULL)",
                intercept=f"regr_intercept({regression_args})",
            )
        )
    )
    invalid_df = complete_df.filter(f"module_temp IS NULL OR NOT {is_plausible}")
    return join_lookup(
        invalid_df, fits, ["plant_id"], spread_by="reading_time"
    ).selectExpr(
        "reading_time",
        "plant_id",
        "module_temp",
        "coalesce(n_training, 0) AS n_training",
        "ambient_temp + intercept + slope * irradiation AS estimated_module_temp",
    )


def fit_inverter_ratio_trend(totals: DataFrame, min_days: int = 3) -> DataFrame:
    """Fit a linear trend to each inverter's ratio on days without downtime. A steady decline suggests soiling."""
    last_day = "max(day) OVER (PARTITION BY inverter_id)"
    return (
        totals.filter("hours_down = 0 AND actual_kwh IS NOT NULL AND expected_kwh > 0")
        .selectExpr(
            "*", "actual_kwh / expected_kwh AS ratio", f"datediff(day, {last_day}) AS x"
        )
        .groupBy("plant_id", "inverter_id")
        .agg(
            *alias_exprs(
                n_days="count(*)",
                last_day="max(day)",
                slope_per_day="regr_slope(ratio, x)",
                fitted_last_ratio="regr_intercept(ratio, x)",
            )
        )
        .filter(f"n_days >= {min_days}")
    )
