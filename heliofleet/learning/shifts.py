"""Change point detection for sudden shifts in inverter performance, such as PV string failures and repairs."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from heliofleet.functions.columns import alias_exprs


def detect_inverter_level_shifts(totals: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Split each inverter's daily ratios into constant-level segments, each with its ``shift`` from the previous one.

    Days with downtime are excluded, since an outage is not a level shift. The segmentation minimises the squared
    deviations from the segment means plus ``penalty`` per segment. A task holds one ratio per day for an inverter.
    """

    def assign_segments(series: pd.Series) -> pd.Series:
        return series.map(lambda ratios: find_optimal_segments(ratios, penalty))

    return (
        totals.where("hours_down = 0 AND actual_kwh IS NOT NULL AND expected_kwh > 0")
        .groupBy("plant_id", "inverter_id")
        .agg(
            *alias_exprs(
                days="sort_array(collect_list(struct(day, actual_kwh / expected_kwh AS ratio)))"
            )
        )
        .withColumn("stretch", pandas_udf(assign_segments, "array<int>")("days.ratio"))
        .selectExpr(
            "plant_id",
            "inverter_id",
            "inline(arrays_zip(days.day, days.ratio, stretch))",
        )
        .groupBy("plant_id", "inverter_id", "stretch")
        .agg(
            *alias_exprs(
                first_day="min(day)",
                last_day="max(day)",
                n_days="count(*)",
                mean_ratio="avg(ratio)",
            )
        )
        .selectExpr(
            "* EXCEPT (stretch)",
            "mean_ratio - lag(mean_ratio) OVER (PARTITION BY inverter_id ORDER BY first_day) AS shift",
        )
    )


def find_optimal_segments(values: np.ndarray, penalty: float) -> np.ndarray:
    """Return each value's 1-based segment id using the PELT algorithm (Killick, Fearnhead and Eckley, 2012).

    The mean and cost of each candidate segment are updated with Welford's algorithm, so an outlier elsewhere in the
    series cannot cause a loss of precision.
    """
    best_cost = 0.0
    last_start = np.zeros(len(values) + 1, int)
    starts = np.zeros(0, int)
    means = np.zeros(0)
    costs = np.zeros(0)
    for i, value in enumerate(values):
        is_candidate = costs <= best_cost
        starts = np.append(starts[is_candidate], i)
        means = np.append(means[is_candidate], value)
        costs = np.append(costs[is_candidate], best_cost)
        delta = value - means
        means += delta / (i + 1 - starts)
        costs += delta * (value - means)
        best_cost, last_start[i + 1] = costs.min() + penalty, starts[costs.argmin()]
    is_segment_start = np.zeros(len(values), np.int32)
    end = len(values)
    while end:
        end = last_start[end]
        is_segment_start[end] = 1
    return is_segment_start.cumsum(dtype=np.int32)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
