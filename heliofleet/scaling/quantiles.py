"""Exact quantiles of groups that are too large for one task.

Spark's ``percentile`` collects a whole group in one task. Here a few histogram passes first find narrow bounds around
each large group's quantile. Values outside those bounds only need to be counted, so the number of values collected
per group has a fixed limit.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from heliofleet.functions.columns import alias_exprs
from heliofleet.scaling import limits
from heliofleet.scaling.checkpoints import Measured, checkpoint_with_stats
from heliofleet.scaling.joins import join_lookup

BINS = 4096
CLAMPED = "CASE WHEN value < low THEN low WHEN value > high THEN high ELSE value END"


def exact_quantile(
    rows: DataFrame, keys: Sequence[str], column: str, quantile: float
) -> DataFrame:
    """Compute the linearly interpolated ``quantile`` and non-null count (``n_values``) of ``column`` per group.

    ``rows`` are scanned more than once, so they should come from a table or a checkpoint. Keys must not be null.
    """
    values = rows.selectExpr(*keys, f"{column} AS value")
    bounds = _find_large_group_bounds(values, keys, quantile)

    def value_at(rank: str) -> str:
        return (
            f"if({rank} < n_low, low, coalesce(get(inside, int({rank} - n_low)), high))"
        )

    return (
        join_lookup(values, bounds, keys, spread_by="value")
        .groupBy(*keys)
        .agg(
            *alias_exprs(
                n_values="count(value)",
                target=f"(count(value) - 1) * {quantile}D",
                low="max(low)",
                high="max(high)",
                n_low="count_if(value <= low)",
                inside="sort_array(collect_list(if(value <= low OR value >= high, NULL, value)))",
            )
        )
        .selectExpr(
            "*",
            f"{value_at('floor(target)')} AS below",
            f"{value_at('ceil(target)')} AS above",
        )
        .selectExpr(
            *keys,
            "n_values",
            "if(below = above, below, below + (above - below) * (target % 1)) AS quantile",
        )
    )


def _find_large_group_bounds(
    values: DataFrame, keys: Sequence[str], quantile: float
) -> Measured:
    """Find ``low`` and ``high`` bounds around each large group's quantile, with few values strictly between them."""
    exceeds_limit = f"n_inside > {max(limits.group_rows(values.sparkSession), 2)}"
    needs_narrowing = f"{exceeds_limit} AND low < high"
    initial_bounds = values.groupBy(*keys).agg(
        *alias_exprs(low="min(value)", high="max(value)", n_inside="count(value)")
    )
    bounds = checkpoint_with_stats(
        initial_bounds.filter(exceeds_limit), n_wide=f"count_if({needs_narrowing})"
    )
    while bounds.figures["n_wide"]:
        narrowed = _narrow_ranges(
            values, bounds.rows.filter(needs_narrowing), keys, quantile
        )
        converged = bounds.rows.filter(f"NOT ({needs_narrowing})")
        bounds = checkpoint_with_stats(
            narrowed.unionByName(converged), n_wide=f"count_if({needs_narrowing})"
        )
    return bounds


def _narrow_ranges(
    values: DataFrame, bounds: DataFrame, keys: Sequence[str], quantile: float
) -> DataFrame:
    """Narrow each range to the histogram bin that contains the quantile, or to the gap between two bins."""
    # Halving prevents the width from overflowing. Each bound gets its own bin, so every pass makes progress.
    half_low = f"greatest(low, -{sys.float_info.max}D) / 2"
    half_high = f"least(high, {sys.float_info.max}D) / 2"
    fraction = (
        f"coalesce(try_divide(value / 2 - {half_low}, {half_high} - {half_low}), 0)"
    )
    bin_expr = f"CASE WHEN value <= low THEN -1 WHEN value >= high THEN {BINS + 1} ELSE floor(least({fraction}, 1) * {BINS}) END"
    group_window = f"PARTITION BY {', '.join(keys)}"
    return (
        join_lookup(
            values.filter("value IS NOT NULL"), bounds, keys, "inner", spread_by="value"
        )
        .groupBy(*keys, *alias_exprs(bin_no=bin_expr))
        .agg(
            *alias_exprs(
                size="count(*)", smallest=f"min({CLAMPED})", largest=f"max({CLAMPED})"
            )
        )
        .selectExpr(
            "*",
            f"sum(size) OVER ({group_window} ORDER BY bin_no) AS up_to",
            f"(sum(size) OVER ({group_window}) - 1) * {quantile}D AS target",
        )
        .filter("up_to > floor(target) AND up_to - size <= ceil(target)")
        .groupBy(*keys)
        .agg(
            *alias_exprs(
                low="if(count(*) = 1, min(smallest), min(largest))",
                high="if(count(*) = 1, max(largest), max(smallest))",
                n_inside="if(count(*) = 1, max(size), 2)",
            )
        )
    )
