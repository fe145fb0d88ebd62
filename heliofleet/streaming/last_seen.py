"""Streaming job that tracks each inverter's latest reading and late-arriving rows.

Used to detect lagging loggers and inverters that have stopped reporting.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.times import seconds_between
from heliofleet.operators.cleaning import conform_generation
from heliofleet.scaling.checkpoints import checkpoint
from heliofleet.scaling.running import with_earlier_max
from heliofleet.sources.journal import rewrite
from heliofleet.sources.store import Store
from heliofleet.streaming.runner import start
from heliofleet.tables import Table

INVERTER_STATUS = Table(
    "inverter_status",
    "inverter_id string, plant_id bigint, last_time timestamp_ntz, ac_power double, n_rows bigint, late_rows bigint, "
    "silent_minutes double",
    key=("inverter_id",),
)


def start_last_seen(
    generation_feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts ``inverter_status``, which is the job's only state.

    The feed must arrive in ``arrival_id`` order.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rewrite(
            store,
            INVERTER_STATUS,
            lambda status: update_status(status, batch),
            batch_id=batch_id,
        )

    return start(generation_feed, store, INVERTER_STATUS.name, process_batch, every)


def update_status(status: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the status table updated with new feed rows.

    ``silent_minutes`` is measured against the fleet's latest reading time, not wall-clock time.
    """
    # Union the stored status as an extra row per inverter. Its null arrival_id sorts before all new rows.
    rows = (
        conform_generation(feed)
        .selectExpr(
            "inverter_id",
            "arrival_id",
            "plant_id",
            "reading_time AS last_time",
            "ac_power",
            "1L AS n_rows",
        )
        .unionByName(status.drop("silent_minutes"), allowMissingColumns=True)
    )
    # Only the first row to arrive for a timestamp can exceed the running maximum, so duplicates are never selected.
    new_max_time = "if(last_time <= seen_before, NULL, last_time)"
    updated = checkpoint(
        with_earlier_max(
            rows, ["inverter_id"], ["arrival_id"], "last_time", "seen_before"
        )
        .groupBy("inverter_id")
        .agg(
            *alias_exprs(
                plant_id=f"max_by(plant_id, {new_max_time})",
                last_time="max(last_time)",
                ac_power=f"max_by(ac_power, {new_max_time})",
                n_rows="sum(n_rows)",
                late_rows="coalesce(sum(late_rows), 0) + count_if(last_time < seen_before)",
            )
        )
    )
    silent_minutes = expr(f"{seconds_between('last_time', 'fleet_time')} / 60")
    fleet_time = updated.selectExpr("max(last_time)").scalar()
    return (
        updated.withColumn("fleet_time", fleet_time)
        .withColumn("silent_minutes", silent_minutes)
        .drop("fleet_time")
    )
