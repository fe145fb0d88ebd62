"""Queries for profiling, cleaning and auditing the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.functions.frames import union_all
from heliofleet.operators import audits, cleaning, profiling, sketches
from heliofleet.plans.merge import compare_with_store
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.store import Store
from heliofleet.tables import GENERATION_FEED, WEATHER_FEED


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the generation and weather feeds."""
    store = Store(spark, data_dir)
    return store.read(GENERATION_FEED), store.read(WEATHER_FEED)


def _nan_as_null(*columns: str) -> str:
    return ", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns)


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both feeds: row and column counts, data types, null counts, and distinct plants and inverters."""
    generation, weather = read_feeds(spark, data_dir)
    return profiling.profile_feeds(generation=generation, weather=weather)


PROFILE_FEEDS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
           {len(table.columns) - 1} AS n_cols,
           count(*) FILTER ({name} IS NULL OR {f"isnan({name})" if data_type == "double" else "false"}) AS n_null,
           {f"count(DISTINCT {name})" if name in ("plant_id", "source_key") else "NULL::BIGINT"} AS n_distinct
    FROM {table.name}
    """
    for feed, table in (("generation", GENERATION_FEED), ("weather", WEATHER_FEED))
    for name, data_type in table.types.items()
    if name != "arrival_id"
)


def normalize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's parsed timestamp and rejection reason, if any."""
    feeds = zip(("generation", "weather"), read_feeds(spark, data_dir))
    return union_all(
        cleaning.normalize_times(feed).selectExpr(
            f"'{name}' AS feed", "arrival_id", "reading_time", "problem"
        )
        for name, feed in feeds
    )


_READING_TIME = r"""
    CASE WHEN contains(date_time, '0000') THEN NULL
         WHEN regexp_full_match(date_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(date_time, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}')
         THEN try_strptime(date_time, '%d-%m-%Y %H:%M') END
"""
_TIMED_GENERATION = f"""
    SELECT *, {_READING_TIME} AS reading_time,
           CASE WHEN reading_time IS NULL THEN 'bad_time' WHEN plant_id IS NULL THEN 'no_plant'
                WHEN source_key IS NULL THEN 'no_inverter' END AS problem
    FROM generation_feed
"""
_TIMED_WEATHER = f"""
    SELECT *, {_READING_TIME} AS reading_time,
           CASE WHEN reading_time IS NULL THEN 'bad_time' WHEN plant_id IS NULL THEN 'no_plant' END AS problem
    FROM weather_feed
"""
NORMALIZE_TIMES_SQL = f"""
    SELECT 'generation' AS feed, arrival_id, reading_time, problem FROM ({_TIMED_GENERATION})
    UNION ALL
    SELECT 'weather', arrival_id, reading_time, problem FROM ({_TIMED_WEATHER})
"""


def detect_dc_scale(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each plant's median AC/DC ratio and flag plants that report DC power ten times too high."""
    return cleaning.detect_dc_scale(
        Store(spark, data_dir).read(GENERATION_FEED), settings
    )


AC_DC_RATIO_SQL = "CASE WHEN dc_power > 0 AND NOT isnan(ac_power / dc_power) THEN ac_power / dc_power END"
DETECT_DC_SCALE_SQL = f"""
    SELECT plant_id, count(ratio) AS n_ratios, median(ratio) AS median_ratio,
           coalesce(median(ratio) < 0.5, false) AS needs_fix
    FROM (SELECT plant_id, {AC_DC_RATIO_SQL} AS ratio FROM generation_feed WHERE plant_id IS NOT NULL)
    GROUP BY plant_id
"""


def repair_dc_scale(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the generation feed with DC power corrected for plants that report it at the wrong scale."""
    feed = Store(spark, data_dir).read(GENERATION_FEED)
    return cleaning.repair_dc_scale(
        feed, cleaning.find_misscaled_plants(feed, settings), settings
    )


REPAIR_DC_SCALE_SQL = f"""
    SELECT arrival_id, date_time, plant_id, source_key,
           if(isnan(dc_power), NULL, dc_power) / if(needs_fix, 10, 1) AS dc_power,
           {_nan_as_null("ac_power", "daily_yield", "total_yield")}, coalesce(needs_fix, false) AS repaired
    FROM generation_feed LEFT JOIN ({DETECT_DC_SCALE_SQL}) USING (plant_id)
"""


def conform_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid generation feed rows with the target table's column names, without deduplicating."""
    return cleaning.conform_generation(Store(spark, data_dir).read(GENERATION_FEED))


CONFORM_GENERATION_SQL = f"""
    SELECT reading_time, source_key AS inverter_id, arrival_id, plant_id,
           {_nan_as_null("dc_power", "ac_power", "daily_yield", "total_yield")}
    FROM ({_TIMED_GENERATION}) WHERE problem IS NULL
"""


def conform_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid weather feed rows with the target table's column names, without deduplicating."""
    return cleaning.conform_weather(Store(spark, data_dir).read(WEATHER_FEED))


CONFORM_WEATHER_SQL = f"""
    SELECT reading_time, plant_id, arrival_id, {_nan_as_null("ambient_temp", "module_temp", "irradiation")}
    FROM (SELECT *, ambient_temperature AS ambient_temp, module_temperature AS module_temp FROM ({_TIMED_WEATHER}))
    WHERE problem IS NULL
"""


def dedup_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate generation rows by reading time and inverter, keeping the first to arrive."""
    return cleaning.dedup_generation(Store(spark, data_dir).read(GENERATION_FEED))


DEDUP_GENERATION_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY reading_time, inverter_id) AS copies
    FROM ({CONFORM_GENERATION_SQL})
    QUALIFY row_number() OVER (PARTITION BY reading_time, inverter_id ORDER BY arrival_id) = 1
"""


def dedup_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate weather rows by reading time and plant, keeping the first to arrive."""
    return cleaning.dedup_weather(Store(spark, data_dir).read(WEATHER_FEED))


DEDUP_WEATHER_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY reading_time, plant_id) AS copies
    FROM ({CONFORM_WEATHER_SQL})
    QUALIFY row_number() OVER (PARTITION BY reading_time, plant_id ORDER BY arrival_id) = 1
"""


def build_inverters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverter dimension from the generation feed, counting plants per inverter to expose conflicts."""
    return cleaning.build_inverters(
        cleaning.get_inverter_plant_pairs(Store(spark, data_dir).read(GENERATION_FEED))
    )


BUILD_INVERTERS_SQL = f"""
    SELECT inverter_id, arg_min(plant_id, arrival_id) AS plant_id, count(DISTINCT plant_id) AS n_plants
    FROM ({CONFORM_GENERATION_SQL}) GROUP BY inverter_id
"""


def build_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plant dimension from the generation feed."""
    return cleaning.build_plants(build_inverters(spark, data_dir))


BUILD_PLANTS_SQL = f"SELECT DISTINCT plant_id FROM ({BUILD_INVERTERS_SQL})"


def audit_feed_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count load constraint violations per feed and rule."""
    return audits.audit_feed_constraints(*read_feeds(spark, data_dir))


AUDIT_FEED_CONSTRAINTS_SQL = f"""
    WITH timed AS ({NORMALIZE_TIMES_SQL}), g AS ({CONFORM_GENERATION_SQL}), w AS ({CONFORM_WEATHER_SQL}),
    per_key AS (
        SELECT 'generation' AS feed, count(*) AS copies,
               count(DISTINCT (dc_power, ac_power, daily_yield, total_yield)) AS versions
        FROM g GROUP BY reading_time, inverter_id
        UNION ALL
        SELECT 'weather', count(*), count(DISTINCT (ambient_temp, module_temp, irradiation))
        FROM w GROUP BY reading_time, plant_id
    ),
    found AS (
        SELECT feed, problem AS rule, 1 AS n FROM timed
        UNION ALL SELECT feed, 'repeated_key', copies - 1 FROM per_key
        UNION ALL SELECT feed, 'conflicting_key', 1 FROM per_key WHERE versions > 1
        UNION ALL SELECT 'generation', 'inverter_in_two_plants', 1 FROM ({BUILD_INVERTERS_SQL}) WHERE n_plants > 1
        UNION ALL SELECT 'weather', 'unknown_plant', 1 FROM w ANTI JOIN g USING (plant_id)
    ),
    rules AS (
        SELECT 'generation' AS feed, unnest(
            ['bad_time', 'no_plant', 'no_inverter', 'repeated_key', 'conflicting_key', 'inverter_in_two_plants']
        ) AS rule
        UNION ALL
        SELECT 'weather', unnest(['bad_time', 'no_plant', 'repeated_key', 'conflicting_key', 'unknown_plant'])
    )
    SELECT feed, rule, coalesce(sum(n), 0)::BIGINT AS violations,
           violations > 0 AND rule NOT IN ('repeated_key', 'conflicting_key', 'unknown_plant') AS blocking
    FROM rules LEFT JOIN found USING (feed, rule) GROUP BY feed, rule
"""


def reconcile_feed_with_store(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile re-sent and stored readings, counting matching, differing, feed-only and store-only rows."""
    store = Store(spark, data_dir)
    return compare_with_store(store.read(GENERATION_FEED), store, settings)


RECONCILE_FEED_WITH_STORE_SQL = f"""
    SELECT inverter_id, reading_time::DATE AS day,
           count(*) FILTER (in_feed AND in_store AND f.ac_power IS NOT DISTINCT FROM s.ac_power) AS matching,
           count(*) FILTER (in_feed AND in_store AND f.ac_power IS DISTINCT FROM s.ac_power) AS differing,
           count(*) FILTER (in_feed IS NULL) AS only_stored, count(*) FILTER (in_store IS NULL) AS only_feed,
           coalesce(sum(f.ac_power - s.ac_power) / 4, 0) AS ac_change_kwh
    FROM (SELECT *, true AS in_feed FROM ({DEDUP_GENERATION_SQL})) f
    FULL JOIN (SELECT *, true AS in_store FROM generation) s USING (reading_time, inverter_id)
    GROUP BY ALL HAVING count(in_feed) > 0 AND count(in_store) > 0
"""


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of inverters and readings in the generation feed, per day and overall."""
    return sketches.approx_feed_coverage(Store(spark, data_dir).read(GENERATION_FEED))
