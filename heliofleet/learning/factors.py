"""Decomposition of a plant's shortfall into a persistent factor per inverter and a shared factor per day."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.frames import union_all
from heliofleet.learning.balancing import update_log_factors, merge_summaries, summarise
from heliofleet.operators.model import INVERTER_DAY
from heliofleet.operators.readings import PLANT_DAY_KEYS
from heliofleet.scaling import limits
from heliofleet.scaling.checkpoints import (
    Measured,
    stage_table_with_stats,
    scratch_table,
)
from heliofleet.scaling.joins import join_lookup

# Maximum number of summaries merged by one task.
FAN_IN = 8

_STATE = "plant_id bigint, days array<int>, actual array<double>, log_factors array<double>, imbalance double"
_SUMMARIES = f"{_STATE}, shard bigint, summary binary"


def fit_inverter_day_factors(totals: DataFrame) -> DataFrame:
    """Fit ``actual = expected * inverter_factor * day_factor`` to match the per-inverter and per-day totals.

    The inverter factor captures an underperforming inverter. The day factor captures soiling, curtailment or sensor
    faults, and is normalised to a maximum of 1 per plant. Each plant is solved by Newton's method, which converges in
    a few passes even when inverters are connected only by a chain of single-day overlaps. Each pass summarises shards
    partitioned by inverter and tree-reduces the results, so a task holds one shard or a few days-by-days matrices.
    """
    cells = totals.where("actual_kwh > 0 AND expected_kwh > 0").select(
        *INVERTER_DAY, "actual_kwh", "expected_kwh"
    )
    plants = stage_table_with_stats(
        _init_factors(cells), most_shards="nvl(max(shards), 1)"
    )
    most_shards = plants.figures["most_shards"]
    shards = scratch_table(
        join_lookup(
            cells,
            plants.narrowed(plants.rows.select("plant_id", "shards")),
            ["plant_id"],
            "inner",
        )
        .groupBy("plant_id", *alias_exprs(shard="pmod(xxhash64(inverter_id), shards)"))
        .agg(
            *alias_exprs(
                cells="collect_list(struct(inverter_id, unix_date(day) AS day, actual_kwh, expected_kwh))"
            )
        )
        .select(
            "plant_id",
            "shard",
            *(f"cells.{name}" for name in cells.columns if name != "plant_id"),
        )
    )
    converged_dfs = []
    for n_passes in itertools.count():
        plants = stage_table_with_stats(
            _next_factors(shards, plants, most_shards, n_passes),
            n_open="count_if(imbalance > 0)",
        )
        converged_dfs.append(plants.rows.where("imbalance = 0"))
        if not plants.figures["n_open"]:
            break
    day_factors = (
        union_all(converged_dfs)
        .selectExpr("plant_id", "array_max(log_factors) AS top", "days", "log_factors")
        .selectExpr(
            "plant_id",
            "top",
            "inline(arrays_zip(days, log_factors)) AS (day, log_factor)",
        )
        .selectExpr(
            "plant_id",
            "date_from_unix_date(day) AS day",
            "exp(log_factor - top) AS day_factor",
        )
    )
    over_inverter = "OVER (PARTITION BY inverter_id)"
    return (
        join_lookup(cells, day_factors, PLANT_DAY_KEYS, "inner")
        .selectExpr(
            "*",
            f"sum(actual_kwh) {over_inverter} / sum(expected_kwh * day_factor) {over_inverter} AS inverter_factor",
        )
        .selectExpr("*", "expected_kwh * inverter_factor * day_factor AS fitted_kwh")
        .select(*cells.columns, "fitted_kwh", "inverter_factor", "day_factor")
    )


def _init_factors(cells: DataFrame) -> DataFrame:
    """Return one row per plant with its shard count and initial log factors from daily actual-to-expected ratios."""
    rows_per_shard = limits.group_rows(cells.sparkSession)
    return (
        cells.groupBy(*PLANT_DAY_KEYS)
        .agg(
            *alias_exprs(
                actual="sum(actual_kwh)",
                guess="ln(sum(actual_kwh)) - ln(sum(expected_kwh))",
                n="count(*)",
            )
        )
        .groupBy("plant_id")
        .agg(
            *alias_exprs(
                calendar="sort_array(collect_list(struct(unix_date(day) AS day, actual, guess)))",
                shards=f"ceil(sum(n) / {rows_per_shard})",
            )
        )
        .select(
            "plant_id",
            "shards",
            *alias_exprs(
                days="calendar.day",
                actual="calendar.actual",
                log_factors="calendar.guess",
                imbalance="1D",
            ),
        )
    )


def _next_factors(
    shards: DataFrame, plants: Measured, most_shards: int, n_passes: int
) -> DataFrame:
    """Run one solver iteration for the plants that have not yet converged."""

    def summarise_shards(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf["summary"] = [
                summarise(
                    row.inverter_id,
                    row.days.searchsorted(row.day),
                    row.actual_kwh,
                    row.expected_kwh,
                    row.log_factors,
                ).tobytes()
                for row in pdf.itertuples()
            ]
            yield pdf.drop(columns=["inverter_id", "day", "actual_kwh", "expected_kwh"])

    def decode_and_merge(pdf: pd.DataFrame) -> np.ndarray:
        return merge_summaries(
            np.frombuffer(summary).reshape(-1, len(pdf.days[0]))
            for summary in pdf.summary
        )

    def merge_shards(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf[:1].assign(summary=[decode_and_merge(pdf).tobytes()])

    def update_plant_state(pdf: pd.DataFrame) -> pd.DataFrame:
        plant = pdf.iloc[0]
        log_factors, imbalance = update_log_factors(
            decode_and_merge(pdf),
            plant.actual,
            plant.log_factors,
            plant.imbalance,
            n_passes,
        )
        return (
            pdf[:1]
            .drop(columns=["shard", "summary"])
            .assign(log_factors=[log_factors], imbalance=imbalance)
        )

    unconverged = plants.narrowed(plants.rows.where("imbalance > 0").drop("shards"))
    summaries = join_lookup(
        shards, unconverged, ["plant_id"], "inner", "shard"
    ).mapInPandas(summarise_shards, _SUMMARIES)
    while most_shards > FAN_IN:
        resharded_df = summaries.selectExpr(
            "* EXCEPT (shard)", f"shard DIV {FAN_IN} AS shard"
        )
        summaries = resharded_df.groupBy("plant_id", "shard").applyInPandas(
            merge_shards, _SUMMARIES
        )
        most_shards /= FAN_IN
    return summaries.groupBy("plant_id").applyInPandas(update_plant_state, _STATE)
