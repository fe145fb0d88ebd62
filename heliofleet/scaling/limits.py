"""Size thresholds read from the session config. They affect the execution strategy, never the result."""

from pyspark.sql import DataFrame, SparkSession

BROADCAST_BYTES = "spark.heliofleet.broadcastBytes"
GROUP_ROWS = "spark.heliofleet.groupRows"

TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
FILE_BYTES_PER_PARTITION = 2**21
SCAN_TASKS = "spark.sql.files.minPartitionNum"
FILE_BYTES_PER_SCAN_TASK = 2**23


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def group_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(GROUP_ROWS, "200000"))


def is_auto_broadcast(table: DataFrame) -> bool:
    """Return whether Spark will auto-broadcast the table based on its file size. Does not trigger a job."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= threshold


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a plain scan. Does not trigger a job."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def size_tasks(spark: SparkSession, table_bytes: int = 0) -> None:
    """Tune the session so that larger tables get more partitions rather than larger ones.

    A reading takes about ten bytes on disk and twenty times that in a sort or a hash table, so tasks spill most of
    their rows at Spark's default partition sizes. Explicitly configured sizes are preserved. Shuffles start with
    enough partitions for the largest table so far, and AQE coalesces the small ones. Scan parallelism scales with that
    table too, since a cluster-wide partition size limit is rarely tuned for such highly compressed files.
    """
    for option, size in TASK_SIZES.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, size)
    partitions = table_bytes // FILE_BYTES_PER_PARTITION
    if partitions > int(
        spark.conf.get(INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(INITIAL_PARTITIONS, partitions)
    scan_tasks = table_bytes // FILE_BYTES_PER_SCAN_TASK
    if scan_tasks > int(
        spark.conf.get(SCAN_TASKS, None) or spark.sparkContext.defaultParallelism
    ):
        spark.conf.set(SCAN_TASKS, scan_tasks)
