"""Jobs that read CSV exports, which are first extracted from the ``plant_files`` archive to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators import profiling
from heliofleet.plans import load
from heliofleet.plans.run_all import run_all
from heliofleet.queries.loads import substitute_loaded_tables
from heliofleet.queries.losses import FLEET_FINDINGS_SQL
from heliofleet.scaling.checkpoints import create_scratch_folder
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.archive import unpack_files
from heliofleet.sources.exports import Exports
from heliofleet.sources.store import Store
from heliofleet.tables import PLANT_FILES


def restore_exports(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived files to a scratch folder and return its path."""
    folder = create_scratch_folder(spark)
    unpack_files(Store(spark, data_dir).read(PLANT_FILES), folder)
    return folder


# Split each non-empty CSV line into cells and attach its file's header. The header itself is row 0.
_LINES = r"""
    SELECT *, first(cells) OVER in_file AS header, row_number() OVER in_file - 1 AS row_no
    FROM (
        SELECT file_name, line_no, [
            if(cell LIKE '"%', replace(regexp_replace(cell, '^"|"$', '', 'g'), '""', '"'), cell)
            FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)
        ] AS cells
        FROM (
            SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (
                SELECT file_name, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n|\r$') AS lines
                FROM plant_files WHERE regexp_full_match(file_name, 'Plant_\d+_(Generation|Weather_Sensor)_Data\.csv')
            )
        ) WHERE line <> ''
    ) WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
"""
_INTEGER = r"' *[+-]?\d+ *'"
_NUMBER = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"


def _missing_as_null(cell: str) -> str:
    return (
        f"if({cell} IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, {cell})"
    )


def _build_file_feed_sql(
    suffix: str, string_columns: list[str], numeric_columns: list[str]
) -> str:
    def get_cell(name: str) -> str:
        return f"cells[list_position(header, '{name.upper()}')]"

    def cast_numeric(name: str, pattern: str, data_type: str) -> str:
        return f"if(regexp_full_match({get_cell(name)}, {pattern}), try_cast({get_cell(name)} AS {data_type}), NULL) AS {name}"

    select_exprs = [
        f"{_missing_as_null(get_cell('date_time'))} AS date_time",
        cast_numeric("plant_id", _INTEGER, "BIGINT"),
        *(f"{_missing_as_null(get_cell(name))} AS {name}" for name in string_columns),
        *(cast_numeric(name, _NUMBER, "DOUBLE") for name in numeric_columns),
    ]
    return f"""
        SELECT row_number() OVER (ORDER BY split_part(file_name, '_', 2)::HUGEINT, file_name, row_no) AS arrival_id,
               file_name, {", ".join(select_exprs)}
        FROM ({_LINES}) WHERE row_no > 0 AND ends_with(file_name, '{suffix}')
    """


_GENERATION_FILES = _build_file_feed_sql(
    "Generation_Data.csv",
    ["source_key"],
    ["dc_power", "ac_power", "daily_yield", "total_yield"],
)
_WEATHER_FILES = _build_file_feed_sql(
    "Sensor_Data.csv", [], ["ambient_temperature", "module_temperature", "irradiation"]
)


def substitute_file_feeds(sql: str) -> str:
    """Wrap ``sql`` in CTEs that replace both feeds with the parsed CSV rows, including ``file_name``."""
    return f"WITH generation_feed AS ({_GENERATION_FILES}), weather_feed AS ({_WEATHER_FILES}) SELECT * FROM ({sql})"


def read_generation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all generation files into one typed DataFrame, resolving columns by header name."""
    exports = Exports.read(spark, restore_exports(spark, data_dir), ["generation"])
    return exports.feed("generation")


GENERATION_FILE_ROWS_SQL = f"SELECT * EXCLUDE (arrival_id) FROM ({_GENERATION_FILES})"


def read_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all weather files into one typed DataFrame, resolving columns by header name."""
    exports = Exports.read(spark, restore_exports(spark, data_dir), ["weather"])
    return exports.feed("weather")


WEATHER_FILE_ROWS_SQL = f"SELECT * EXCLUDE (arrival_id) FROM ({_WEATHER_FILES})"


def explore_plant_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return each file's shape, column types, null counts and inverter count."""
    return load.explore_exports(restore_exports(spark, data_dir), Store.scratch(spark))[
        "file_profiles"
    ]


_CELLS = f"""
    SELECT file_name, row_no::INTEGER AS row_no, column_no::INTEGER AS column_no, header[column_no] AS column_name,
           {_missing_as_null("cells[column_no]")} AS cell
    FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM ({_LINES}))
"""
FILE_PROFILES_SQL = f"""
    SELECT file_name, column_no, column_name,
           CASE WHEN n_rows = 0 THEN 'text' WHEN n_integers = n_rows THEN 'integer'
                WHEN n_numbers + n_null = n_rows THEN 'float' ELSE 'text' END AS data_type,
           n_null, n_rows, max(column_no) OVER in_file AS n_cols,
           CASE WHEN contains(file_name, 'Generation')
                THEN coalesce(max(n_values) FILTER (column_name = 'SOURCE_KEY') OVER in_file, 0) END AS n_inverters
    FROM (
        SELECT file_name, column_no, column_name, count(*) - 1 AS n_rows,
               count(*) FILTER (row_no > 0 AND cell IS NULL) AS n_null,
               count(*) FILTER (row_no > 0 AND regexp_full_match(cell, {_INTEGER})) AS n_integers,
               count(*) FILTER (row_no > 0 AND regexp_full_match(cell, {_NUMBER})) AS n_numbers,
               count(DISTINCT cell) FILTER (row_no > 0) AS n_values
        FROM ({_CELLS}) GROUP BY ALL
    ) WINDOW in_file AS (PARTITION BY file_name)
"""


def preview_plant_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five rows of each file in file order, with one output row per cell."""
    return profiling.preview_exports(
        Exports.read(spark, restore_exports(spark, data_dir))
    )


FILE_PREVIEWS_SQL = f"SELECT * FROM ({_CELLS}) WHERE row_no BETWEEN 1 AND 5"


def load_plant_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the CSV exports and return the written generation rows with ``plant_id`` and ``has_weather``."""
    store = Store.scratch(spark)
    load.load_exports(restore_exports(spark, data_dir), store, settings)
    return load.read_loaded_generation(store)


LOADED_GENERATION_SQL = substitute_file_feeds(substitute_loaded_tables("""
        SELECT reading_time, inverter_id, plant_id, dc_power, ac_power, daily_yield, total_yield,
               measured IS NOT NULL AS has_weather
        FROM generation JOIN inverters USING (inverter_id)
        LEFT JOIN (SELECT plant_id, reading_time, true AS measured FROM weather) USING (plant_id, reading_time)
    """))


def run_all_from_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full pipeline on the CSV exports and return the key findings per plant."""
    return run_all(restore_exports(spark, data_dir), Store.scratch(spark), settings)


FINDINGS_FROM_FILES_SQL = substitute_file_feeds(
    substitute_loaded_tables(FLEET_FINDINGS_SQL)
)
