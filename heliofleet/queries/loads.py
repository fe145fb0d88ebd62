"""Load jobs for the raw feeds: full refresh, plant-level append and row-level merge."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators import losses
from heliofleet.plans import analysis, append, load, merge
from heliofleet.plans.fleet import Fleet
from heliofleet.plans.serving import StoredModel
from heliofleet.queries.feeds import (
    BUILD_INVERTERS_SQL,
    CONFORM_GENERATION_SQL,
    DEDUP_GENERATION_SQL,
    DEDUP_WEATHER_SQL,
    REPAIR_DC_SCALE_SQL,
    read_feeds,
)
from heliofleet.queries.losses import (
    DAILY_PERFORMANCE_SQL,
    FLAGGED_DAYS_SQL,
    INVERTER_SUMMARY_SQL,
)
from heliofleet.queries.model import SCORE_READINGS_SQL
from heliofleet.queries.readings import LABEL_READINGS_SQL
from heliofleet.scaling.concurrency import run_concurrently
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources.store import Store
from heliofleet.tables import (
    BASE_TABLES,
    DAILY_PERFORMANCE,
    GENERATION,
    INVERTERS,
    WEATHER,
)

_DELIVERED = f"""
    new_generation AS (
        SELECT reading_time, inverter_id, r.dc_power, r.ac_power, r.daily_yield, r.total_yield
        FROM ({DEDUP_GENERATION_SQL}) JOIN ({REPAIR_DC_SCALE_SQL}) r USING (arrival_id)
    ),
    new_inverters AS (SELECT inverter_id, plant_id FROM ({BUILD_INVERTERS_SQL})),
    new_weather AS (SELECT * EXCLUDE (arrival_id, copies) FROM ({DEDUP_WEATHER_SQL}))
"""
_MERGED = ", ".join(f"""merged_{table.name} AS (
        SELECT * FROM {table.name}
        UNION ALL BY NAME SELECT * FROM new_{table.name} ANTI JOIN {table.name} USING ({", ".join(table.key)})
    )""" for table in (GENERATION, INVERTERS, WEATHER))


def _substitute_tables(prefix: str, sql: str) -> str:
    """Wrap ``sql`` in CTEs that replace the stored tables with their ``<prefix>_<name>`` equivalents."""
    table_names = ("generation", "inverters", "weather")
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {prefix}_{name})" for name in table_names
    )
    return f"SELECT * FROM (WITH {ctes} SELECT * FROM ({sql}))"


def substitute_loaded_tables(sql: str) -> str:
    """Wrap ``sql`` in CTEs that replace the stored tables with the result of a full load of the feeds."""
    return f"WITH {_DELIVERED} {_substitute_tables('new', sql)}"


def refresh_base_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the four base tables from the feeds and return per-plant control totals for the written data."""
    store = Store.scratch(spark)
    load.load_feeds(*read_feeds(spark, data_dir), store, settings)
    return load.control_totals(store)


CONTROL_TOTALS_SQL = substitute_loaded_tables("""
    SELECT plant_id, n IS NOT NULL AS listed, coalesce(n_inverters, 0) AS n_inverters,
           coalesce(n, 0) AS generation_rows,
           coalesce(n_weather, 0) AS weather_rows, first_time, last_time, dc_sum, ac_sum, irradiation_sum
    FROM (
        SELECT plant_id, count(DISTINCT inverter_id) AS n_inverters, count(*) AS n, min(reading_time) AS first_time,
               max(reading_time) AS last_time, sum(dc_power) AS dc_sum, sum(ac_power) AS ac_sum
        FROM generation JOIN inverters USING (inverter_id) GROUP BY plant_id
    )
    FULL JOIN (SELECT plant_id, count(*) AS n_weather, sum(irradiation) AS irradiation_sum FROM weather GROUP BY ALL)
    USING (plant_id)
""")


def feed_loss_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each inverter's losses and flag counts directly from the feeds, without writing any tables."""
    fleet = Fleet.from_feeds(*read_feeds(spark, data_dir), settings)
    return losses.summarise_inverters_with_flags(fleet.day_totals, settings)


FEED_LOSS_REPORT_SQL = substitute_loaded_tables(f"""
    SELECT s.*, count(*) FILTER (reason = 'downtime') AS downtime_days,
           count(*) FILTER (reason = 'underperforming') AS underperforming_days
    FROM ({INVERTER_SUMMARY_SQL}) s LEFT JOIN ({FLAGGED_DAYS_SQL}) f ON f.inverter_id = s.inverter_id GROUP BY ALL
""")


def append_new_plants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append new plants from the feeds to a copy of the stored tables and return the outcome for each plant."""
    store = Store(spark, data_dir).copy_to(Store.scratch(spark), BASE_TABLES)
    return append.append_new_plants(*read_feeds(spark, data_dir), store, settings)[
        "appended_plants"
    ]


APPENDED_PLANTS_SQL = f"""
    WITH {_DELIVERED},
    outcomes AS (
        SELECT plant_id, CASE
            WHEN plant_id IN (SELECT plant_id FROM plants UNION SELECT plant_id FROM inverters
                              UNION SELECT plant_id FROM weather) THEN 'known_plant'
            WHEN bool_or(inverter_id IN (SELECT inverter_id FROM inverters UNION SELECT inverter_id FROM generation
                                         UNION SELECT inverter_id FROM ({BUILD_INVERTERS_SQL}) WHERE n_plants > 1))
            THEN 'inverter_conflict' ELSE 'appended' END AS outcome
        FROM ({CONFORM_GENERATION_SQL}) GROUP BY plant_id
    ),
    power AS (
        SELECT plant_id, 'appended' AS outcome, count(DISTINCT inverter_id) AS n_inverters, count(*) AS n_power,
               sum(dc_power) AS dc_sum
        FROM new_generation JOIN new_inverters USING (inverter_id) GROUP BY plant_id
    ),
    sun AS (SELECT plant_id, 'appended' AS outcome, count(*) AS n_weather FROM new_weather GROUP BY plant_id)
    SELECT plant_id, outcome, coalesce(n_inverters, 0) AS inverters_added, coalesce(n_power, 0) AS generation_added,
           coalesce(n_weather, 0) AS weather_added, dc_sum
    FROM outcomes LEFT JOIN power USING (plant_id, outcome) LEFT JOIN sun USING (plant_id, outcome)
"""


def merge_late_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the feeds into a copy of the stored tables and return merge statistics per inverter."""
    store = Store(spark, data_dir).copy_to(Store.scratch(spark), BASE_TABLES)
    return merge.merge_late_readings(*read_feeds(spark, data_dir), store, settings)[
        "merged_inverters"
    ]


MERGED_INVERTERS_SQL = f"""
    WITH {_DELIVERED}, {_MERGED}
    SELECT inverter_id, plant_id, count(stored) AS stored_rows, count(*) - count(stored) AS inserted_rows,
           count(*) FILTER (stored AND delivered) AS ignored_rows, count(measured) AS rows_with_weather,
           sum(dc_power) AS dc_sum, sum(ac_power) AS ac_sum
    FROM merged_generation
    LEFT JOIN merged_inverters USING (inverter_id)
    LEFT JOIN (SELECT reading_time, inverter_id, true AS stored FROM generation) USING (reading_time, inverter_id)
    LEFT JOIN (SELECT reading_time, inverter_id, true AS delivered FROM new_generation)
    USING (reading_time, inverter_id)
    LEFT JOIN (SELECT reading_time, plant_id, true AS measured FROM merged_weather) USING (reading_time, plant_id)
    GROUP BY inverter_id, plant_id
"""


def restate_daily_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return restated daily performance with each row's change type.

    Publishes daily performance, merges the feeds into a copy of the tables, then upserts the recomputed rows.
    """
    source = Store(spark, data_dir)
    store = Store.scratch(spark)
    run_concurrently(
        spark,
        lambda: source.copy_to(store, [INVERTERS, GENERATION, WEATHER]),
        lambda: store.replace(
            DAILY_PERFORMANCE, Fleet.of(source, settings).daily_performance
        ),
    )
    return merge.restate_daily_performance(
        *read_feeds(spark, data_dir), store, store, settings
    )


RESTATED_DAILY_PERFORMANCE_SQL = f"""
    WITH {_DELIVERED}, {_MERGED}
    SELECT now.*, CASE WHEN was.day IS NULL THEN 'inserted' WHEN now IS DISTINCT FROM was THEN 'updated'
                       ELSE 'unchanged' END AS change
    FROM ({_substitute_tables("merged", DAILY_PERFORMANCE_SQL)}) now
    LEFT JOIN ({DAILY_PERFORMANCE_SQL}) was ON was.day = now.day AND was.inverter_id = now.inverter_id
"""


def serve_stored_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the model output, merge the feeds into a copy of the tables, and report the stored model's coverage."""
    store = Store(spark, data_dir).copy_to(Store.scratch(spark), BASE_TABLES)
    cleaned_batch, _ = run_concurrently(
        spark,
        lambda: load.clean_feeds(*read_feeds(spark, data_dir), settings).computed(),
        lambda: analysis.store_expected_power(store, store, settings),
    )
    merge.merge_delivery(cleaned_batch, store)
    return StoredModel(store, store).coverage()


MODEL_COVERAGE_SQL = f"""
    WITH {_DELIVERED}, {_MERGED}
    SELECT now.plant_id, reading_time::DATE AS day, count(was.status) AS scored_rows,
           count(*) - scored_rows AS unscored_rows, sum(was.expected_ac) / 4 AS stored_expected_kwh,
           sum(now.ac_power) FILTER (was.status IS NULL) / 4 AS unscored_kwh,
           max(unscored_rows) OVER (PARTITION BY now.plant_id) > 0 AS stale
    FROM ({_substitute_tables("merged", LABEL_READINGS_SQL)}) now
    LEFT JOIN ({SCORE_READINGS_SQL}) was USING (reading_time, inverter_id)
    WHERE now.irradiation > 0 GROUP BY now.plant_id, day
"""
