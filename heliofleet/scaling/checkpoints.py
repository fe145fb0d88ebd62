"""Truncate lineage by writing to shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from heliofleet.functions.columns import alias_exprs
from heliofleet.sources.filesystem import create_temp_folder

FIELD_BYTES = 8
COMPRESSION = "zstd"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may do without the setting. It gets a new folder, which goes when Spark ends.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(create_temp_folder(spark, f"file:{tempfile.gettempdir()}"))
    return context.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage. Use this for results that are read more than once."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_folder(spark))
    return rows.checkpoint()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the checkpoint folder for the lifetime of the application."""
    return create_temp_folder(spark, get_checkpoint_folder(spark))


def scratch_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch folder as Parquet and read them back.

    Prefer this to a checkpoint for large data with several consumers, as each benefits from column pruning. It is
    required for iterative self-joins: a checkpoint inherits Spark's size estimate, each join multiplies it, and after
    a dozen iterations query planning stalls on a number with millions of digits.
    """
    path = f"{create_scratch_folder(rows.sparkSession)}/rows.parquet"
    rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count, uncompressed size and any additional metrics (``figures``)."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict[str, Any]

    def narrowed(self, rows: DataFrame) -> "Measured":
        """Wrap a filter or projection of this DataFrame, keeping the measured size as an upper bound."""
        return replace(self, rows=rows)


def checkpoint_with_stats(rows: DataFrame, **extra_metrics: str) -> Measured:
    """Checkpoint ``rows`` and collect their count, size and ``extra_metrics`` aggregates in the same pass."""
    return _materialize_with_stats(rows, extra_metrics, checkpoint)


def stage_table_with_stats(rows: DataFrame, **extra_metrics: str) -> Measured:
    """Like :func:`checkpoint_with_stats`, but materialize the rows with :func:`scratch_table`."""
    return _materialize_with_stats(rows, extra_metrics, scratch_table)


def _materialize_with_stats(
    rows: DataFrame,
    extra_metrics: dict[str, str],
    materialize: Callable[[DataFrame], DataFrame],
) -> Measured:
    observation = Observation()
    metrics = alias_exprs(
        n_rows="count(*)",
        n_bytes=f"coalesce(sum({_row_size_expr(rows.schema)}), 0)",
        **extra_metrics,
    )
    materialized = materialize(rows.observe(observation, *metrics))
    stats = observation.get
    return Measured(
        materialized,
        stats["n_rows"],
        stats["n_bytes"],
        {name: stats[name] for name in extra_metrics},
    )


def _row_size_expr(schema: StructType) -> str:
    variable_size_exprs = [
        f"coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0)"
        for field in schema
        if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType))
    ]
    return " + ".join([f"{FIELD_BYTES * (len(schema) + 1)}L", *variable_size_exprs])
