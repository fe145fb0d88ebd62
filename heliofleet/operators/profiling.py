"""Raw input profiling: row counts, column types, missing values and row previews."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from heliofleet.functions import cells
from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.frames import union_all
from heliofleet.sources.exports import FEED_NAME_EXPR, Exports


def profile_columns(df: DataFrame, count_distinct: Sequence[str] = ()) -> DataFrame:
    """Return one row per column with its type, the table shape, null/NaN count and optional distinct count."""
    dtypes = df.dtypes

    def build_profile_expr(name: str, data_type: str) -> str:
        is_null = f"`{name}` IS NULL" + (
            f" OR isnan(`{name}`)" if data_type in ("float", "double") else ""
        )
        n_distinct = (
            f"count(DISTINCT `{name}`)"
            if name in count_distinct
            else "CAST(NULL AS BIGINT)"
        )
        return f"""struct(
            '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows, {len(dtypes)} AS n_cols,
            count_if({is_null}) AS n_null, {n_distinct} AS n_distinct)"""

    profile_exprs = ", ".join(build_profile_expr(*column) for column in dtypes)
    return df.selectExpr(f"array({profile_exprs}) AS columns").selectExpr(
        "inline(columns)"
    )


def profile_feeds(**feeds: DataFrame) -> DataFrame:
    """Run :func:`profile_columns` on each named feed, with exact distinct counts of plants and inverters."""
    profiles = [
        profile_columns(feed.drop("arrival_id"), ["plant_id", "source_key"]).select(
            lit(name).alias("feed"), "*"
        )
        for name, feed in feeds.items()
    ]
    return union_all(profiles)


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    counts = [
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS n_rows")
        for name, df in tables.items()
    ]
    return union_all(counts)


def profile_exports(exports: Exports) -> DataFrame:
    """Return one row per file and header column with the narrowest inferred type, missing count and file shape.

    Profiles of generation files also include the distinct inverter count.
    """
    headers = exports.headers()
    # Pre-aggregate by inverter to get the exact inverter count in the same pass and spread large files across tasks.
    column_stats = (
        exports.rows("SOURCE_KEY")
        .selectExpr(
            "file_name",
            f"{cells.cast_cell('SOURCE_KEY', 'string')} AS sender",
            "posexplode(cells) AS (at, raw)",
        )
        .selectExpr("*", f"{cells.unquote('raw')} AS cell")
        .groupBy("file_name", "at", "sender")
        .agg(
            *alias_exprs(
                n_cells="count(*)",
                n_present=f"count_if(NOT {cells.is_missing('cell')})",
                n_numbers=f"count_if({cells.is_number('cell')})",
                n_integers=f"count_if({cells.is_integer('cell')})",
            )
        )
        .groupBy("file_name", "at")
        .agg(
            *alias_exprs(
                n_cells="sum(n_cells)",
                n_present="sum(n_present)",
                n_numbers="sum(n_numbers)",
                n_integers="sum(n_integers)",
                n_senders="count(sender)",
            )
        )
    )
    # Every line has at least one cell, so the first column's counts are the largest and cover the whole file.
    return (
        headers.selectExpr(
            "file_name",
            "size(column_names) AS n_cols",
            "posexplode(column_names) AS (at, column_name)",
        )
        .join(column_stats, ["file_name", "at"], "left")
        .fillna(0)
        .selectExpr(
            "*",
            "max(n_cells) OVER (PARTITION BY file_name) AS n_rows",
            "max(n_senders) OVER (PARTITION BY file_name) AS n_file_senders",
        )
        .selectExpr(
            "file_name",
            "at + 1 AS column_no",
            "column_name",
            """CASE WHEN n_rows = 0 OR n_numbers < n_present THEN 'text'
                    WHEN n_integers = n_rows THEN 'integer' ELSE 'float' END AS data_type""",
            "n_rows - n_present AS n_null",
            "n_rows",
            "n_cols",
            f"if({FEED_NAME_EXPR} = 'generation', n_file_senders, NULL) AS n_inverters",
        )
    )


def preview_exports(exports: Exports, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of each file in file order, with one output row per cell."""
    return (
        exports.first_rows(n)
        .join(exports.headers(), "file_name")
        .selectExpr(
            "file_name",
            "row_no",
            "cells",
            "posexplode(column_names) AS (at, column_name)",
        )
        .selectExpr(
            "file_name",
            "row_no",
            "at + 1 AS column_no",
            "column_name",
            f"{cells.cast_cell(cells.unquote('get(cells, at)'), 'string')} AS cell",
        )
    )
