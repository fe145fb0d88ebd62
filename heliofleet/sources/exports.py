"""Read the plants' CSV exports: one generation and one weather file per plant, each with its own header.

Spark's CSV source applies a single header to all files in a scan, but column order varies by plant. The files are
therefore read as text lines, which keeps large files splittable, and each line is joined to its own file's header.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr, length, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from heliofleet.functions import cells
from heliofleet.functions.columns import alias_exprs
from heliofleet.scaling.checkpoints import (
    Measured,
    checkpoint_with_stats,
    scratch_table,
)
from heliofleet.scaling.joins import join_lookup
from heliofleet.scaling.running import with_earlier_sum
from heliofleet.tables import GENERATION_FEED, WEATHER_FEED

# Export files are named Plant_<number>_<feed suffix>.csv.
FILE_SUFFIXES = {"generation": "Generation_Data", "weather": "Weather_Sensor_Data"}
FEED_TABLES = {"generation": GENERATION_FEED, "weather": WEATHER_FEED}
FEEDS = tuple(FEED_TABLES)
FEED_NAME_EXPR = f"if(endswith(file_name, '{FILE_SUFFIXES['generation']}.csv'), 'generation', 'weather')"

_COLUMN_NAMES = f"transform({cells.split('header')}, cell -> {cells.unquote('cell')})"


def scan_lines(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    feeds: Sequence[str] = FEEDS,
) -> DataFrame:
    """Read the exports in ``folder`` as a batch or stream of lines. Files with other names are not opened."""
    suffixes = [FILE_SUFFIXES[feed] for feed in feeds]
    return (
        reader.text(
            folder,
            lineSep="\n",
            pathGlobFilter=f"Plant_[0-9]*_{{{','.join(suffixes)}}}.csv",
        )
        .filter(
            rf"_metadata.file_name RLIKE r'^Plant_\d+_({'|'.join(suffixes)})\.csv\z'"
        )
        .selectExpr(
            "_metadata.file_name AS file_name",
            "_metadata.file_block_start AS block_start",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
    )


@dataclass(frozen=True)
class Exports:
    """The raw lines of a set of exports, which are rescanned on each use rather than materialized.

    Attributes:
        first_lines: Each non-empty file's ``header`` line and its number of occurrences, ``n_headers``.
    """

    lines: DataFrame
    first_lines: Measured

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, feeds: Sequence[str] = FEEDS
    ) -> "Exports":
        """Read the exports in ``folder``."""
        return cls.of(scan_lines(spark.read, folder, feeds))

    @classmethod
    def of(cls, lines: DataFrame) -> "Exports":
        """Create an instance from the output of :func:`scan_lines`, eagerly extracting the headers."""
        # Data rows have a colon in their timestamp and headers rarely do, so nearly all lines only need to be counted.
        file_headers = checkpoint_with_stats(
            _extract_headers(lines, "NOT contains(line, ':')"),
            n_missed="count_if(header IS NULL)",
        )
        if file_headers.figures["n_missed"]:
            fallback_lines = join_lookup(
                lines,
                file_headers.rows.filter("header IS NULL"),
                ["file_name"],
                "left_semi",
                spread_by="line",
            )
            file_headers = checkpoint_with_stats(
                file_headers.rows.filter("header IS NOT NULL").union(
                    _extract_headers(fallback_lines, "true")
                )
            )
        return cls(lines, file_headers)

    def headers(self) -> DataFrame:
        """Return the ``file_name`` and original ``column_names`` of each non-empty file."""
        return self.first_lines.rows.selectExpr(
            "file_name", f"{_COLUMN_NAMES} AS column_names"
        )

    def rows(self, *column_names: str, feeds: Sequence[str] = FEEDS) -> DataFrame:
        """Return the non-empty data lines, unordered, as ``file_name`` and raw ``cells`` with quotes preserved.

        Each of ``column_names`` is extracted as a string column, which is null if missing from the file or line.
        """
        feed_filter = expr(FEED_NAME_EXPR).isin(*feeds)
        column_positions = self._places(column_names)
        joined = join_lookup(
            self.lines.filter(feed_filter),
            column_positions,
            ["file_name"],
            "inner",
            spread_by="line",
        )
        # Repeated headers count as data. Without line numbers, drop every header line and then add the repeats back.
        repeated_headers = column_positions.rows.filter(feed_filter).selectExpr(
            "*", "explode(array_repeat(header, int(n_headers - 1))) line"
        )
        data_lines = (
            joined.filter("line != '' AND line != header")
            .drop("block_start")
            .unionByName(repeated_headers)
        )
        return _parse_cells(data_lines, column_names, "file_name", "cells")

    def first_rows(self, n: int) -> DataFrame:
        """Return ``file_name``, ``row_no`` and ``cells`` for the first ``n`` rows of each file.

        Each task applies the limit before the shuffle.
        """
        file_window = "PARTITION BY file_name ORDER BY block_start, position"
        return (
            _with_position(self.lines.filter("line != ''"))
            .selectExpr("*", f"row_number() OVER ({file_window}) AS line_rank")
            .filter(f"line_rank > 1 AND line_rank <= {n + 1}")
            .selectExpr(
                "file_name",
                "line_rank - 1 AS row_no",
                f"{cells.split('line')} AS cells",
            )
        )

    def feed(self, feed: str) -> DataFrame:
        """Return the ``generation`` or ``weather`` rows, with ``file_name`` and the feed's typed columns."""
        return self.rows(*_column_names(feed), feeds=[feed]).selectExpr(
            "file_name", *_typed_columns(feed)
        )

    def numbered_feed(
        self, feed: str, stage: Callable[[DataFrame], DataFrame] = scratch_table
    ) -> DataFrame:
        """Like :meth:`feed`, but add ``line_no`` and an ``arrival_id`` ordered by file number, file name and line.

        Line order is only stable once materialized, so the typed rows are staged once and numbered from that copy.

        Args:
            stage: Function that materializes a DataFrame and returns the stored copy. It may add columns.
        """
        column_names = _column_names(feed)
        lines = _with_position(self.lines.filter(expr(FEED_NAME_EXPR) == feed))
        joined = join_lookup(
            lines,
            self._places(column_names),
            ["file_name"],
            "inner",
            spread_by="position",
        )
        location_cols = ["file_name", "block_start", "position"]
        parsed = _parse_cells(
            joined, column_names, *location_cols, "line = '' AS is_empty"
        )
        staged = stage(
            parsed.selectExpr(*location_cols, "is_empty", *_typed_columns(feed))
        )
        return (
            join_lookup(
                staged.filter("NOT is_empty"),
                _compute_block_offsets(staged),
                location_cols[:2],
                "inner",
                spread_by="position",
            )
            .filter("position != header_position")
            .selectExpr(
                "file_name",
                "lines_before + position - start + 1 AS line_no",
                "arrivals_before + position - start + 1 AS arrival_id",
                *staged.drop(*location_cols, "is_empty").columns,
            )
        )

    def _places(self, column_names: Sequence[str]) -> Measured:
        """Return the file headers with the zero-based index of each requested column, as ``<name>_at``."""
        index_exprs = (
            f"CAST(array_position(column_names, '{name}') - 1 AS INT) AS {name}_at"
            for name in column_names
        )
        parsed = self.first_lines.rows.selectExpr(
            "*", f"{_COLUMN_NAMES} AS column_names"
        )
        return self.first_lines.narrowed(
            parsed.selectExpr("* EXCEPT (column_names)", *index_exprs)
        )


def _with_position(lines: DataFrame) -> DataFrame:
    """Add a ``position`` that numbers the lines of each block in order. Values are not stable across scans."""
    return lines.withColumn("position", monotonically_increasing_id())


def _extract_headers(lines: DataFrame, header_condition: str) -> DataFrame:
    """Return each file's ``header`` and ``n_headers``. The header is null if it fails ``header_condition``."""
    return (
        _with_position(lines.filter("line != ''"))
        .groupBy(
            "file_name",
            "block_start",
            *alias_exprs(text=f"if({header_condition}, line, NULL)"),
        )
        .agg(*alias_exprs(position="min(position)", n="count(*)"))
        .groupBy("file_name", "text")
        .agg(*alias_exprs(first="min((block_start, position))", n="sum(n)"))
        .groupBy("file_name")
        .agg(*alias_exprs(header="min_by(text, first)", n_headers="min_by(n, first)"))
    )


def _compute_block_offsets(staged: DataFrame) -> DataFrame:
    """Compute each block's start position, its file's header position, and its line offsets in the file and feed."""
    file_window = "PARTITION BY file_name"
    blocks = (
        staged.groupBy("file_name", "block_start")
        .agg(
            *alias_exprs(
                start="min(position)",
                n_lines="count(*)",
                top="min(if(is_empty, NULL, position))",
            )
        )
        .selectExpr(
            "*",
            f"sum(n_lines) OVER ({file_window} ORDER BY block_start) - n_lines AS lines_before",
            f"min_by(top, if(top IS NULL, NULL, block_start)) OVER ({file_window}) AS header_position",
            r"regexp_extract(file_name, r'^Plant_0*(\d+)_') AS file_no",
            f"{FEED_NAME_EXPR} AS feed",
        )
    )
    sort_keys = [length("file_no"), "file_no", "file_name", "block_start"]
    return with_earlier_sum(
        blocks, ["feed"], sort_keys, "n_lines", "arrivals_before"
    ).drop("feed", "file_no")


def _parse_cells(
    lines: DataFrame, column_names: Sequence[str], *passthrough_exprs: str
) -> DataFrame:
    cell_exprs = (
        f"{cells.unquote(f'get(cells, {name}_at)')} AS {name}" for name in column_names
    )
    return lines.selectExpr("*", f"{cells.split('line')} AS cells").selectExpr(
        *passthrough_exprs, *cell_exprs
    )


def _column_names(feed: str) -> list[str]:
    return [name.upper() for name in FEED_TABLES[feed].columns if name != "arrival_id"]


def _typed_columns(feed: str) -> list[str]:
    types = FEED_TABLES[feed].types
    return [
        f"{cells.cast_cell(name, types[name.lower()])} AS {name.lower()}"
        for name in _column_names(feed)
    ]
