"""Check every query that has reference SQL against it, on both the sample and edge-case datasets."""

import sys
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from heliofleet.queries import dashboard, files, loads, losses, streams
from heliofleet.queries.catalog import discover_queries
from tests.compare import assert_same_rows, run_sql
from tests.helpers import CLUSTER_SCALE_CONF, session_options

QUERIES = discover_queries()

# Each SQL constant is named after its query, unless the query name describes a job rather than its output.
SQL_BY_QUERY = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
} | {
    "append_new_plants": loads.APPENDED_PLANTS_SQL,
    "dashboard_refresh": dashboard.PLANT_LIST_SQL,
    "explore_plant_files": files.FILE_PROFILES_SQL,
    "flag_issues": losses.LOSS_BY_PLANT_SQL,
    "inverter_day_detail": dashboard.OPENING_CURVES_SQL,
    "load_plant_files": files.LOADED_GENERATION_SQL,
    "merge_late_readings": loads.MERGED_INVERTERS_SQL,
    "preview_plant_files": files.FILE_PREVIEWS_SQL,
    "query_views": losses.INVERTERS_WITH_DOWNTIME_SQL,
    "read_generation_files": files.GENERATION_FILE_ROWS_SQL,
    "read_weather_files": files.WEATHER_FILE_ROWS_SQL,
    "refresh_base_tables": loads.CONTROL_TOTALS_SQL,
    "restate_daily_performance": loads.RESTATED_DAILY_PERFORMANCE_SQL,
    "run_all_from_files": files.FINDINGS_FROM_FILES_SQL,
    "serve_stored_model": loads.MODEL_COVERAGE_SQL,
    "stream_dedup_generation": streams.CLEAN_GENERATION_SQL,
    "stream_flagged_days": losses.FLAGGED_DAYS_SQL,
    "stream_inverter_last_seen": streams.INVERTER_STATUS_SQL,
    "stream_label_readings": streams.LABELLED_FEED_READINGS_SQL,
    "stream_outage_alerts": streams.OUTAGE_ALERTS_SQL,
    "stream_plant_files": streams.FILE_LEDGER_SQL,
    "stream_plant_hourly_energy": streams.PLANT_HOURLY_ENERGY_SQL,
}

# Together, these queries cover every code path intended for very large datasets.
CLUSTER_SCALE_QUERIES = [
    "common_cause_groups",
    "daily_performance",
    "diagnose_gaps",
    "flag_issues",
    "inverter_capacity",
    "inverter_day_detail",
    "load_plant_files",
    "plant_inverters",
    "plant_loss_waterfall",
    "plant_outage_incidents",
    "quality_report",
    "stream_inverter_last_seen",
]
CASES = [
    *((name, "cluster_sized") for name in CLUSTER_SCALE_QUERIES),
    *(
        (name, tables)
        for name, sql in SQL_BY_QUERY.items()
        if sql
        for tables in ("sample", "awkward")
    ),
]


@pytest.fixture(scope="module")
def results(
    request, spark, data_root, awkward_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Map each selected case to a future of (actual, expected). The tables are tiny, so queries run concurrently."""

    def run_case(name: str, tables: str) -> tuple:
        session = spark.newSession()
        data_dir = str(data_root / "sf0.001") if tables == "sample" else awkward_dir
        with session_options(
            session, CLUSTER_SCALE_CONF if tables == "cluster_sized" else {}
        ):
            return QUERIES[name](session, data_dir).toArrow(), run_sql(
                SQL_BY_QUERY[name], data_dir
            )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_case, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(results, name, tables):
    actual, expected = results[name, tables].result()
    assert_same_rows(actual, expected)
    assert (
        actual.num_rows or tables == "sample"
    ), "the awkward fleet should give every query something to find"
