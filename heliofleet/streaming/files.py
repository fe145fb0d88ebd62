"""Streaming job that loads each CSV export exactly once as it lands in a directory."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.frames import union_all
from heliofleet.operators import cleaning
from heliofleet.scaling.concurrency import run_concurrently
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.exports import FEED_NAME_EXPR, FEEDS, Exports, scan_lines
from heliofleet.sources.store import Store
from heliofleet.streaming.runner import start
from heliofleet.tables import GENERATION, QUARANTINE, WEATHER, Table

FILE_GENERATION = Table(
    "file_generation", f"file_name string, plant_id bigint, {GENERATION.schema}"
)
FILE_WEATHER = Table("file_weather", f"file_name string, {WEATHER.schema}")
FILE_LEDGER = Table(
    "file_ledger",
    "file_name string, feed string, n_rows bigint, rejected_rows bigint, repeated_rows bigint, loaded_rows bigint, "
    "first_time timestamp_ntz, last_time timestamp_ntz, measure_sum double",
    key=("file_name",),
)
FILE_KEYS = ["file_name"]


def start_file_loader(
    input_dir: str,
    store: Store,
    settings: Settings = DEFAULTS,
    every: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a query that cleans each new export in ``input_dir`` separately and logs load metrics to ``file_ledger``.

    A file is always processed in a single micro-batch, so no state is needed across batches.

    Args:
        max_files: Maximum number of files per micro-batch.
    """

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        exports = Exports.of(lines)
        raw_generation, raw_weather = run_concurrently(
            store.spark,
            *(
                partial(exports.numbered_feed, feed, cleaning.stage_feed)
                for feed in FEEDS
            ),
        )
        misscaled = cleaning.find_misscaled_plants(raw_generation, settings, FILE_KEYS)
        repaired = cleaning.repair_dc_scale(raw_generation, misscaled, settings)
        outputs = {
            FILE_GENERATION: cleaning.dedup_generation(repaired, FILE_KEYS),
            FILE_WEATHER: cleaning.dedup_weather(raw_weather, FILE_KEYS),
            QUARANTINE: cleaning.rejected_rows(
                generation=raw_generation, weather=raw_weather
            ),
        }
        writes = (
            partial(store.replace_batch, table, rows, batch_id)
            for table, rows in outputs.items()
        )
        generation, weather, _ = run_concurrently(store.spark, *writes)
        ledger = _build_ledger(
            union_all([raw_generation, raw_weather]), generation, weather
        )
        store.replace_batch(FILE_LEDGER, ledger, batch_id)

    reader = store.spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # By default Spark ignores files over a week older than the newest one, and copied files can keep old timestamps.
    return start(
        scan_lines(reader.option("maxFileAge", "36500d"), input_dir),
        store,
        FILE_LEDGER.name,
        process_batch,
        every,
    )


def _build_ledger(
    raw: DataFrame, generation: DataFrame, weather: DataFrame
) -> DataFrame:
    """Reconcile each file's ``raw`` rows with the rows that were loaded."""
    parts = [
        raw.selectExpr("file_name", "line_no", "problem"),
        generation.selectExpr("file_name", "reading_time", "dc_power AS measure"),
        weather.selectExpr("file_name", "reading_time", "irradiation AS measure"),
    ]
    return (
        union_all(parts)
        .groupBy("file_name", *alias_exprs(feed=FEED_NAME_EXPR))
        .agg(
            *alias_exprs(
                n_rows="count(line_no)",
                rejected_rows="count(problem)",
                repeated_rows="count(line_no) - count(problem) - count(reading_time)",
                loaded_rows="count(reading_time)",
                first_time="min(reading_time)",
                last_time="max(reading_time)",
                measure_sum="sum(measure)",
            )
        )
    )
