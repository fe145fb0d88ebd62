"""Tests that queries on empty tables return empty results instead of raising errors."""

from concurrent.futures import ThreadPoolExecutor

from heliofleet.queries.catalog import discover_queries
from heliofleet.tables import BASE_TABLES, GENERATION_FEED, PLANT_FILES, WEATHER_FEED
from tests.helpers import write_tables


def test_only_audit_and_profiling_queries_return_rows_for_empty_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        dict.fromkeys([*BASE_TABLES, GENERATION_FEED, WEATHER_FEED, PLANT_FILES], ()),
    )
    queries = discover_queries()
    with ThreadPoolExecutor(6) as pool:
        row_counts = dict(
            zip(
                queries,
                pool.map(
                    lambda query: len(query(spark, data_dir).collect()),
                    queries.values(),
                ),
            )
        )
    assert {name: count for name, count in row_counts.items() if count} == {
        "audit_constraints": 8,
        "audit_feed_constraints": 11,
        "profile_feeds": 12,
        "table_counts": 4,
    }
