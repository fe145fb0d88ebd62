"""Single-pass approximations using fixed-size mergeable sketches, for cases where a known error is acceptable."""

from pyspark.sql import DataFrame

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.times import DAY
from heliofleet.operators.cleaning import filter_valid_rows
from heliofleet.operators.model import compute_implied_capacity
from heliofleet.settings import DEFAULTS, Settings

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1000
# 2^15 HyperLogLog registers give a standard error of 0.6 %.
HLL_PRECISION = 15


def approx_plant_capacity(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each plant's capacity with a rank error of at most 0.1 % of its calibration readings."""
    capacity_expr = f"percentile_approx(implied_kw, {settings.capacity_quantile}D, {QUANTILE_ACCURACY})"
    calibration = compute_implied_capacity(readings, settings)
    return calibration.groupBy("plant_id").agg(
        *alias_exprs(n_readings="count(*)", capacity_kw=capacity_expr)
    )


def approx_ratio_quantiles(
    scored: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate p10, p50 and p90 of the performance ratios of individual sunlit readings, per plant and fleet-wide."""
    deciles_expr = (
        f"percentile_approx(ratio, array(0.1D, 0.5D, 0.9D), {QUANTILE_ACCURACY})"
    )
    return (
        scored.filter(
            f"{solar.is_sunlit_reading(settings)} AND expected_ac > 0 AND ac_power IS NOT NULL"
        )
        .selectExpr("plant_id", "ac_power / expected_ac AS ratio")
        .rollup("plant_id")
        .agg(*alias_exprs(n_readings="count(*)", deciles=deciles_expr))
        .selectExpr(
            "if(plant_id IS NULL, 'fleet', 'plant') AS scope",
            "plant_id",
            "n_readings",
            "deciles[0] AS p10",
            "deciles[1] AS p50",
            "deciles[2] AS p90",
        )
    )


def approx_feed_coverage(generation_feed: DataFrame) -> DataFrame:
    """Count the feed's valid rows and estimate its distinct inverters and readings, per day and overall."""
    daily_sketches = (
        filter_valid_rows(generation_feed)
        .groupBy(*alias_exprs(day=DAY))
        .agg(
            *alias_exprs(
                n_rows="count(*)",
                inverters=f"hll_sketch_agg(xxhash64(source_key), {HLL_PRECISION})",
                readings=f"hll_sketch_agg(xxhash64(reading_time, source_key), {HLL_PRECISION})",
            )
        )
    )
    metric_exprs = {
        "n_rows": "sum(n_rows)",
        "n_inverters": "hll_sketch_estimate(hll_union_agg(inverters))",
        "n_readings": "hll_sketch_estimate(hll_union_agg(readings))",
    }
    scope_expr = "coalesce(CAST(day AS STRING), 'all')"
    return (
        daily_sketches.rollup("day")
        .agg(*alias_exprs(**metric_exprs))
        .selectExpr(f"{scope_expr} AS scope", *metric_exprs)
    )
