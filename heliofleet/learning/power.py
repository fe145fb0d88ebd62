"""Per-inverter AC power prediction from weather conditions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.times import DAY
from heliofleet.scaling.checkpoints import checkpoint_with_stats
from heliofleet.scaling.joins import join_lookup
from heliofleet.settings import DEFAULTS, Settings

# Half-life of the sample weights. Down-weighting older readings lets the model track soiling and cleaning.
HALF_LIFE_DAYS = 3
# Prior strength: the weighted unit output at which an hour's observed gain and its inverter's gain count equally.
HOUR_PRIOR = 0.5
# Typical module temperature rise above ambient, in degrees Celsius per kW/m^2. Used when the sensor is faulty.
TYPICAL_HEATING = 30


def predict_expected_power(
    scored: DataFrame, first_test_day: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return scored readings from ``first_test_day`` onwards with ``predicted_ac``, training only on earlier days.

    The prediction is the weather-based unit output times a gain per inverter and hour of day, which captures inverter
    size, soiling and shading. Hourly gains with little history are shrunk towards the inverter's gain. An inverter
    with no history falls back to the plant's gain, then the fleet's. The fitted capacity is not used because it would
    leak data from the test period.
    """
    fallback_temp = f"coalesce(ambient_temp + {TYPICAL_HEATING} * irradiation, {settings.rated_temp}D)"
    module_temp = (
        f"if({solar.has_plausible_temp(settings)}, module_temp, {fallback_temp})"
    )
    output_columns = [
        "reading_time",
        "plant_id",
        "inverter_id",
        "status",
        "ac_power",
        "expected_ac",
    ]
    readings = scored.selectExpr(
        *output_columns,
        f"{solar.unit_output(settings, module_temp)} AS unit",
        "hour(reading_time) AS hour",
    )
    is_training = f"reading_time < TIMESTAMP_NTZ'{first_test_day}'"

    age = f"datediff(DATE'{first_test_day}', {DAY}) - 1"
    weight = f"greatest(pow(0.5D, ({age}) / {HALF_LIFE_DAYS}), 1e-9)"
    hourly_totals = checkpoint_with_stats(
        readings.filter(
            f"{is_training} AND status = 'ok' AND unit > 0 AND abs(ac_power * unit) < double('inf')"
        )
        .groupBy("plant_id", "inverter_id", "hour")
        .agg(
            *alias_exprs(
                made=f"sum({weight} * ac_power)", offered=f"sum({weight} * unit)"
            )
        ),
        fleet_gain="try_divide(sum(made), sum(offered))",
    )
    over_inverter = "OVER (PARTITION BY inverter_id)"
    inverter_gains = (
        hourly_totals.rows.selectExpr(
            "*",
            f"try_divide(sum(made) {over_inverter}, sum(offered) {over_inverter}) AS inverter_gain",
        )
        .selectExpr(
            "*",
            f"(made + {HOUR_PRIOR}D * inverter_gain) / (offered + {HOUR_PRIOR}D) AS hour_gain",
        )
        .groupBy("inverter_id")
        .agg(
            *alias_exprs(
                inverter_gain="max(inverter_gain)",
                hour_gains="map_from_entries(collect_list((hour, hour_gain)))",
            )
        )
    )
    plant_gains = hourly_totals.rows.groupBy("plant_id").agg(
        *alias_exprs(plant_gain="try_divide(sum(made), sum(offered))")
    )

    test_df = readings.filter(f"NOT {is_training} AND expected_ac IS NOT NULL")
    test_df = join_lookup(
        join_lookup(test_df, plant_gains, ["plant_id"]),
        inverter_gains,
        ["inverter_id"],
        spread_by="reading_time",
    )
    prediction_expr = (
        "unit * coalesce(hour_gains[hour], inverter_gain, plant_gain, fleet_gain)"
    )
    return test_df.withColumn(
        "fleet_gain", lit(hourly_totals.figures["fleet_gain"] or 0.0)
    ).selectExpr(
        *output_columns,
        f"if(abs({prediction_expr}) < double('inf'), {prediction_expr}, 0) AS predicted_ac",
    )


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the physical and learned models on test readings with status ``ok``."""
    return predictions.filter("status = 'ok' AND ac_power IS NOT NULL").selectExpr(
        "count(*) AS n_readings",
        "avg(abs(ac_power - expected_ac)) AS physical_mae_kw",
        "avg(abs(ac_power - predicted_ac)) AS learned_mae_kw",
    )
