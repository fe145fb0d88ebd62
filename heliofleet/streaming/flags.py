"""Streaming job that flags underperforming inverter-days."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from heliofleet.functions.columns import alias_exprs
from heliofleet.operators import losses, model
from heliofleet.operators.readings import label_readings
from heliofleet.scaling.checkpoints import checkpoint, checkpoint_with_stats
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.journal import rewrite
from heliofleet.sources.store import Store, collect_days
from heliofleet.streaming.runner import start
from heliofleet.tables import FLAGGED_DAYS, INVERTERS, WEATHER, Table

DAY_SUMS = Table(
    "day_sums",
    "day date, plant_id bigint, inverter_id string, n_scored bigint, n_sunlit bigint, n_down bigint, ac_sum double, "
    "model_sum double, paired_ac_sum double, paired_model_sum double, down_model_sum double",
    key=FLAGGED_DAYS.key,
    by_day=True,
)


def start_flagged_days(
    generation: DataFrame,
    base: Store,
    capacity: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``flagged_days`` in ``store`` from clean generation rows arriving in any order.

    Each micro-batch updates running sums per inverter and day, then recomputes the flags of the affected days from
    those sums. A late row can therefore add, change or remove a flag.

    Args:
        base: Store containing the inverter and weather tables.
        capacity: Previously fitted plant capacities.
    """
    capacity_with_stats = checkpoint_with_stats(capacity)
    sum_exprs = {
        name: f"sum({name})"
        for name in DAY_SUMS.columns
        if name not in model.INVERTER_DAY
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        days = collect_days(batch)
        batch_sums = model.day_sums(
            label_readings(
                batch, base.read(INVERTERS), base.read(WEATHER, days), settings
            ),
            settings,
        )

        def add_batch_sums(existing: DataFrame) -> DataFrame:
            return (
                existing.unionByName(batch_sums)
                .groupBy(*model.INVERTER_DAY)
                .agg(*alias_exprs(**sum_exprs))
            )

        rewrite(store, DAY_SUMS, add_batch_sums, days, batch_id)
        daily = losses.daily_performance(
            model.day_totals(
                store.read_or_empty(DAY_SUMS, days), capacity_with_stats, settings
            )
        )
        store.replace_days(
            FLAGGED_DAYS, checkpoint(losses.flagged_days(daily, settings)), days
        )

    return start(generation, store, FLAGGED_DAYS.name, process_batch, every)
