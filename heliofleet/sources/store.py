"""Read and write access to a directory of Parquet tables. Concurrent writes to a table are not supported."""

import random
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, lit

from heliofleet.functions.times import DAY
from heliofleet.scaling import limits
from heliofleet.scaling.checkpoints import (
    COMPRESSION,
    Measured,
    checkpoint_with_stats,
    create_scratch_folder,
    scratch_table,
)
from heliofleet.scaling.concurrency import run_concurrently
from heliofleet.scaling.joins import broadcast_if_small, fits_broadcast
from heliofleet.scaling.timelines import (
    TIME_BUCKET,
    filter_by_time_masks,
    prefilter_by_time_masks,
    build_time_masks,
)
from heliofleet.sources import filesystem
from heliofleet.tables import Table

Reports = dict[str, DataFrame]

# Read up to this many day partitions by explicit path, which avoids listing the other partitions.
MAX_NAMED_DAYS = 400
# Copy tables spanning up to this many days without a shuffle, at the cost of one file per task and day.
MAX_DAYS_PER_TASK = 32


@dataclass(frozen=True)
class Store:
    """A collection of tables under ``root``, each a Parquet file or directory named ``<name>.parquet``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the cluster's shared directory. It is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark))

    def within(self, subdir: str) -> "Store":
        """Return a store rooted at a subdirectory of this one."""
        return Store(self.spark, f"{self.root}/{subdir}")

    def path(self, table: Table) -> str:
        """Return the table's path."""
        return f"{self.root}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return filesystem.exists(self.spark, self.path(table))

    def read(self, table: Table, days: Sequence[date] | None = None) -> DataFrame:
        """Read the table with its declared schema. For day-partitioned tables, ``days`` selects the partitions."""
        if days is None or not table.by_day:
            return _scan(
                self.spark.read.schema(table.schema), self.path(table)
            ).selectExpr(*table.columns)
        return self.read_dated(table, days).selectExpr(*table.columns)

    def read_dated(self, table: Table, days: Sequence[date] | None = None) -> DataFrame:
        """Read a day-partitioned table, or only the given ``days``, with a ``day`` column for partition pruning."""
        path = self.path(table)
        day_expr = _day_expr(table.columns)
        reader = self.spark.read.schema(
            table.schema if "day" in table.columns else f"{table.schema}, day date"
        )
        if not filesystem.exists(self.spark, f"{path}/day=*"):
            rows = self.read(table).withColumn("day", expr(day_expr))
        elif days is None or len(days) > MAX_NAMED_DAYS:
            rows = _scan(reader, path)
        elif days and filesystem.exists(
            self.spark, partition_glob := f"{path}/day={{{','.join(map(str, days))}}}"
        ):
            rows = _scan(reader.option("basePath", path), partition_glob)
        else:
            rows = self._empty(table).withColumn("day", expr(day_expr))
        if days is None:
            return rows
        # The range predicate allows Parquet data skipping even when there are no partition directories.
        day_literals = [f"DATE'{day}'" for day in sorted(days)] or ["NULL"]
        return rows.filter(
            f"day >= {day_literals[0]} AND day <= {day_literals[-1]} AND day IN ({', '.join(day_literals)})"
        )

    def read_or_empty(
        self, table: Table, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist yet."""
        return self.read(table, days) if self.has(table) else self._empty(table)

    def require_updatable(self, *tables: Table) -> None:
        """Raise ``ValueError`` if a table is a single file, or is day-partitioned but has unpartitioned files.

        Spark would ignore the unpartitioned files once partition directories were added.
        """
        for table in tables:
            path = self.path(table)
            has_unpartitioned_files = table.by_day and filesystem.exists(
                self.spark, f"{path}/[!._]*.parquet"
            )
            if has_unpartitioned_files or filesystem.is_file(self.spark, path):
                raise ValueError(
                    f"{path} is not laid out for updates; Store.copy_to makes a copy that is."
                )

    def replace(self, table: Table, rows: DataFrame, *, gathered: bool = False) -> None:
        """Overwrite the whole table with ``rows``. For ``gathered``, see :meth:`append`."""
        writer = _build_writer(table, rows, gathered).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self.path(table), mode="overwrite")

    def replace_all(
        self, dfs_by_table: Mapping[Table, DataFrame], *, gathered: bool = False
    ) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark,
            *(
                partial(self.replace, *item, gathered=gathered)
                for item in dfs_by_table.items()
            ),
        )

    def replace_days(self, table: Table, rows: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the given day partitions with ``rows``, leaving the others unchanged. Evaluates ``rows`` twice."""
        self.require_updatable(table)
        path = self.path(table)
        _build_writer(table, rows).option("partitionOverwriteMode", "dynamic").parquet(
            path, mode="overwrite"
        )
        for empty_day in set(days) - set(collect_days(rows)):
            partition_path = f"{path}/day={empty_day.isoformat()}"
            if filesystem.exists(self.spark, partition_path):
                self._empty(table).drop("day").write.parquet(
                    partition_path, mode="overwrite"
                )

    def replace_batch(self, table: Table, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch to its own partition and read it back. A replay overwrites only that partition."""
        path = f"{self.path(table)}/batch_id={batch_id}"
        rows.selectExpr(*table.columns).write.parquet(path, mode="overwrite")
        return self.spark.read.schema(table.schema).parquet(path)

    def append(self, table: Table, rows: DataFrame, *, gathered: bool = False) -> None:
        """Append ``rows`` to the table. Set ``gathered`` to skip the shuffle by day if each task covers few days."""
        self.require_updatable(table)
        # Use a random attempt ID: Hadoop commits all finished tasks under an ID, including those of a killed run.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        writer = _build_writer(table, rows, gathered).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.parquet(self.path(table), mode="append")

    def matching(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the stored rows, if any, that match a row of ``keys`` on all of its columns (a semi join).

        Statistics on the keys are used to prune day partitions and skip files outside the key range. Stored rows are
        not shuffled unless the keys are too large to broadcast. Large sets of reading keys are encoded as time
        bitmasks. ``keys`` is evaluated more than once and may contain duplicates.
        """
        if _is_large_reading_set(table, keys):
            series_cols = _series_columns(keys.columns)
            return filter_by_time_masks(
                self.read_or_empty(table, collect_days(keys)),
                build_time_masks(keys, series_cols),
                series_cols,
            )
        return self._matching_rows(table, keys)

    def _matching_rows(self, table: Table, keys: DataFrame) -> DataFrame:
        bound_exprs = {
            f"{agg}_{name}": f"CAST({agg}({name}) AS STRING)"
            for name in keys.columns
            for agg in ("min", "max")
        }
        keys_with_stats = checkpoint_with_stats(
            keys,
            **bound_exprs,
            days=_collect_days_expr(keys) if table.by_day else "array('')",
        )
        existing = self.read_or_empty(
            table, _parse_days(keys_with_stats) if table.by_day else None
        )
        for name in keys.columns:
            low, high = (
                lit(keys_with_stats.figures[f"{agg}_{name}"]).cast(table.types[name])
                for agg in ("min", "max")
            )
            existing = existing.filter(col(name).between(low, high))
        return existing.join(
            broadcast_if_small(keys_with_stats), keys.columns, "left_semi"
        )

    def absent(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is not in the table (an anti join). Appending only these makes retries safe.

        Large sets of readings are compared using time bitmasks. Any partitioning of ``rows`` by day is preserved.
        """
        keys = rows.select(*table.key)
        if not _is_large_reading_set(table, keys):
            return _partition_for_write(
                table,
                rows.join(self._matching_rows(table, keys), keys.columns, "left_anti"),
            )
        series_cols = _series_columns(table.key)
        existing_masks = build_time_masks(
            self.read_or_empty(table, collect_days(keys)), series_cols
        ).withColumnRenamed("times", "stored")
        joined_masks = build_time_masks(keys, series_cols).join(
            existing_masks, [*series_cols, TIME_BUCKET]
        )
        duplicate_masks = checkpoint_with_stats(
            joined_masks.selectExpr(
                *series_cols, TIME_BUCKET, "times & stored AS times"
            ).filter("times != 0")
        )
        if fits_broadcast(duplicate_masks):
            return (
                filter_by_time_masks(rows, duplicate_masks, series_cols, inside=False)
                if duplicate_masks.n_rows
                else rows
            )
        new_rows, possible_duplicates = prefilter_by_time_masks(
            rows, duplicate_masks.rows, series_cols
        )
        return new_rows.unionByName(
            _partition_for_write(
                table,
                filter_by_time_masks(
                    possible_duplicates, duplicate_masks, series_cols, inside=False
                ),
            )
        )

    def copy_to(self, target: "Store", tables: Iterable[Table]) -> "Store":
        """Copy tables into another store, and return that store."""

        def copy_table(table: Table) -> None:
            rows = self.read(table)
            needs_partitioning = table.by_day and not filesystem.exists(
                self.spark, f"{self.path(table)}/day=*"
            )
            target.replace(
                table,
                rows,
                gathered=not needs_partitioning
                or len(collect_days(rows)) <= MAX_DAYS_PER_TASK,
            )

        run_concurrently(self.spark, *(partial(copy_table, table) for table in tables))
        return target

    def save_reports(self, reports: Reports) -> Reports:
        """Write a job's reports under ``reports/`` and return DataFrames backed by the written files."""

        def save(name: str, rows: DataFrame) -> DataFrame:
            rows.write.parquet(self._report_path(name), mode="overwrite")
            return self.spark.read.schema(rows.schema).parquet(self._report_path(name))

        return dict(
            zip(
                reports,
                run_concurrently(
                    self.spark, *(partial(save, *report) for report in reports.items())
                ),
            )
        )

    def report(self, name: str) -> DataFrame:
        """Read a report saved by an earlier job."""
        return self.spark.read.parquet(self._report_path(name))

    def _report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}.parquet"

    def _empty(self, table: Table) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in table.types.items()
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)


def collect_days(rows: DataFrame) -> list[date]:
    """Return the sorted, distinct calendar days in ``rows``. Only one value per day is collected to the driver."""
    days = (
        rows.selectExpr(f"{_day_expr(rows.columns)} AS day")
        .filter("day IS NOT NULL")
        .distinct()
    )
    return sorted(row.day for row in days.collect())


def checkpoint_with_days(rows: DataFrame) -> tuple[DataFrame, list[date]]:
    """Checkpoint ``rows`` and collect their distinct days (see :func:`collect_days`) in a single pass."""
    checkpointed = checkpoint_with_stats(rows, days=_collect_days_expr(rows))
    return checkpointed.rows, _parse_days(checkpointed)


def stage_table_with_days(rows: DataFrame) -> tuple[DataFrame, list[date]]:
    """Like :func:`checkpoint_with_days`, but stage the rows as Parquet, which is far more compact for large inputs."""
    staged = scratch_table(rows)
    return staged, collect_days(staged)


def _scan(reader: DataFrameReader, path: str) -> DataFrame:
    rows = reader.parquet(path)
    limits.size_tasks(rows.sparkSession, limits.estimate_size_bytes(rows))
    return rows


def _is_large_reading_set(table: Table, keys: DataFrame) -> bool:
    return (
        table.by_day
        and "reading_time" in keys.columns
        and keys.count() > limits.group_rows(keys.sparkSession)
    )


def _series_columns(key_cols: Sequence[str]) -> list[str]:
    return [name for name in key_cols if name != "reading_time"]


def _collect_days_expr(rows: DataFrame) -> str:
    # Cast to strings because observed metrics use Java's legacy calendar, which shifts dates before 1583.
    return f"CAST(collect_set({_day_expr(rows.columns)}) AS ARRAY<STRING>)"


def _parse_days(checkpointed: Measured) -> list[date]:
    return sorted(map(date.fromisoformat, checkpointed.figures["days"]))


def _day_expr(columns: Sequence[str]) -> str:
    return "day" if "day" in columns else DAY


def _partition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    if not table.by_day:
        return rows
    return (
        rows.withColumn("day", expr(_day_expr(rows.columns)))
        .hint("rebalance", "day")
        .select(*rows.columns)
    )


def _build_writer(
    table: Table, rows: DataFrame, gathered: bool = False
) -> DataFrameWriter:
    rows = rows.selectExpr(*table.columns)
    if not table.by_day:
        return (
            rows.orderBy(*table.lookup_by) if table.lookup_by else rows
        ).write.option("compression", COMPRESSION)
    rows = rows.withColumn("day", expr(_day_expr(table.columns)))
    # Both the global sort and the rebalance produce few files per day and split large days across tasks as needed.
    if table.lookup_by:
        rows = rows.orderBy("day", *table.lookup_by)
    elif not gathered:
        rows = rows.hint("rebalance", "day")
    if table.ordered_by:
        rows = rows.sortWithinPartitions(
            *dict.fromkeys(["day", table.ordered_by, *table.key])
        )
    return rows.write.option("compression", COMPRESSION).partitionBy("day")
