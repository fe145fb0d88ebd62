"""Helpers for starting streaming jobs, reading file streams and backfilling from historical data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from heliofleet.functions.times import seconds_between
from heliofleet.scaling import limits
from heliofleet.scaling.checkpoints import COMPRESSION
from heliofleet.sources.filesystem import make_folder
from heliofleet.sources.store import Store
from heliofleet.tables import Table

BACKFILL_PARTS = 3


def read_table_stream(source: Store, table: Table) -> DataFrame:
    """Stream the Parquet files that land in the table's directory, using the table's declared schema."""
    make_folder(source.spark, source.path(table))
    return (
        source.spark.readStream.schema(table.schema)
        .parquet(source.path(table))
        .selectExpr(*table.columns)
    )


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, with its checkpoint in the output store.

    Args:
        every: Trigger interval such as ``"5 minutes"``, or ``None`` to process all available data and stop.
    """
    limits.size_tasks(stream.sparkSession)
    checkpoint_path = f"{store.root}/checkpoints/{name}"
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def backfill(
    source: Store,
    tables: Sequence[Table],
    job: Callable[..., StreamingQuery],
    n_batches: int = BACKFILL_PARTS,
) -> None:
    """Backfill a streaming job's output by replaying historical tables.

    The tables are replayed in ``n_batches`` consecutive batches, with feeds split by ``arrival_id`` and readings by
    time. ``job`` receives one stream per table and resumes from its checkpoint for each batch.
    """
    landing_store = Store.scratch(source.spark)
    streams = [read_table_stream(landing_store, table) for table in tables]
    for batches in zip(
        *(_split_into_batches(source.read(table), n_batches) for table in tables)
    ):
        for table, batch in zip(tables, batches):
            batch.write.parquet(
                landing_store.path(table), mode="append", compression=COMPRESSION
            )
        job(*streams).awaitTermination()


def _split_into_batches(rows: DataFrame, n_batches: int) -> list[DataFrame]:
    epoch_seconds = seconds_between("TIMESTAMP_NTZ'1970-01-01'", "reading_time")
    split_key = "arrival_id" if "arrival_id" in rows.columns else epoch_seconds
    min_key, max_key = rows.selectExpr(
        f"coalesce(min({split_key}), 0)", f"coalesce(max({split_key}), 0)"
    ).first()
    bounds = [
        min_key - 1 + (max_key - min_key + 1) * i // n_batches
        for i in range(n_batches + 1)
    ]
    return [
        rows.filter(f"{split_key} > {low} AND {split_key} <= {high}")
        for low, high in zip(bounds, bounds[1:])
    ]
