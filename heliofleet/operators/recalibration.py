"""Iterative capacity recalibration that excludes the days flagged by earlier fits."""

from pyspark.sql import DataFrame

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.frames import union_all
from heliofleet.operators.losses import DAY_RATIO
from heliofleet.operators.model import estimate_capacity_from_day_sums, day_totals
from heliofleet.scaling.checkpoints import checkpoint_with_stats, scratch_table
from heliofleet.settings import DEFAULTS, Settings

REFIT_CONDITION = "n_on_flagged_days > 0 AND n_on_flagged_days < n_readings"


def refit_capacity_without_flags(
    daily_sums: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Iteratively refit plant capacity, permanently excluding calibration readings from flagged days.

    A plant has converged when the next iteration would exclude none or all of its remaining calibration readings.
    ``daily_sums`` holds checkpointed daily sums with their calibration readings. Iterations run on these sums instead
    of the raw readings, and process only the plants that have not yet converged.
    """
    is_flagged = solar.is_flagged(DAY_RATIO, settings)
    unflagged_kw_expr = f"if({is_flagged}, array(), implied_kw)"
    passthrough_cols = [name for name in daily_sums.columns if name != "implied_kw"]
    pending_sums = daily_sums.selectExpr("*", "CAST(NULL AS DOUBLE) AS first_kw")
    converged_fits = []
    while True:
        plant_fits = checkpoint_with_stats(
            day_totals(
                pending_sums,
                estimate_capacity_from_day_sums(pending_sums, settings),
                settings,
            )
            .filter("n_readings IS NOT NULL")
            .groupBy("plant_id")
            .agg(
                *alias_exprs(
                    first_capacity_kw="max(coalesce(first_kw, capacity_kw))",
                    capacity_kw="max(capacity_kw)",
                    refits=f"{len(converged_fits)}L",
                    n_readings="max(n_readings)",
                    flagged_days=f"count_if({is_flagged})",
                    n_on_flagged_days=f"sum(if({is_flagged}, size(implied_kw), 0))",
                )
            ),
            n_changing=f"count_if({REFIT_CONDITION})",
        )
        converged_fits.append(plant_fits.rows.filter(f"NOT ({REFIT_CONDITION})"))
        if not plant_fits.figures["n_changing"]:
            return union_all(converged_fits).drop("n_on_flagged_days")
        pending_sums = scratch_table(
            day_totals(pending_sums, plant_fits, settings)
            .filter(REFIT_CONDITION)
            .selectExpr(
                *passthrough_cols,
                f"{unflagged_kw_expr} AS implied_kw",
                "first_capacity_kw AS first_kw",
            )
        )
