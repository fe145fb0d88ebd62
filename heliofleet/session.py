"""Build a Spark session tuned for these jobs. The settings do not affect results."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that adds a shuffle to the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffle hash join to avoid sorting the readings when the build side's partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # Delete checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep Arrow batches small, since several copies of each are held outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # A job generates far more classes than the default cache size of 100, so later stages would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds its own classes, so all sessions, including streaming ones, can share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the session. ``options`` override ``DEFAULT_SPARK_CONF``, which overrides the cluster defaults."""
    builder = SparkSession.builder.appName("heliofleet").config(
        map=DEFAULT_SPARK_CONF | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
