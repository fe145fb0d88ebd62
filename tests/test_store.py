"""Tests for table writes and recovery from interrupted writes."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from heliofleet import Store
from heliofleet.sources import filesystem
from heliofleet.sources.journal import Journal, rewrite, upsert
from heliofleet.tables import Table
from tests.helpers import (
    make_arrow_table,
    make_df,
    collect_sorted,
    session_options,
    stopped_at,
    write_tables,
)

COUNTS = Table(
    "counts", "day date, name string, n bigint", key=("day", "name"), by_day=True
)
MONDAY = date(2024, 5, 6)
TUESDAY = date(2024, 5, 7)
LONG_AGO = date(1, 1, 1)
INITIAL_ROWS = [(LONG_AGO, "a", 1), (MONDAY, "a", 1), (MONDAY, "b", 1)]


@pytest.fixture
def filled(spark, store):
    store.replace(COUNTS, make_df(spark, COUNTS, INITIAL_ROWS))
    return store


def count_up(rows):
    return rows.selectExpr("day", "name", "n + 1 AS n")


def test_read_scans_only_requested_partitions(filled):
    df = filled.read(COUNTS, [LONG_AGO, TUESDAY])
    assert collect_sorted(df) == INITIAL_ROWS[:1]
    assert all("day=0001-01-01" in path for path in df.inputFiles())
    assert (
        collect_sorted(filled.read(COUNTS, [TUESDAY]))
        == collect_sorted(filled.read(COUNTS, []))
        == []
    )


def test_replace_removes_old_partitions_even_in_dynamic_overwrite_mode(spark, filled):
    with session_options(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        filled.replace(COUNTS, make_df(spark, COUNTS, [(TUESDAY, "c", 1)]))
    assert collect_sorted(filled.read(COUNTS)) == [(TUESDAY, "c", 1)]


def test_upsert_preserves_unmatched_rows_and_other_partitions(spark, filled):
    original_files = filled.read(COUNTS, [LONG_AGO]).inputFiles()
    upsert(
        filled,
        COUNTS,
        make_df(spark, COUNTS, [(MONDAY, "b", 5), (TUESDAY, "c", 6)]),
        [MONDAY, TUESDAY],
    )
    assert collect_sorted(filled.read(COUNTS)) == [
        *INITIAL_ROWS[:2],
        (MONDAY, "b", 5),
        (TUESDAY, "c", 6),
    ]
    assert filled.read(COUNTS, [LONG_AGO]).inputFiles() == original_files


def test_rewrite_can_delete_all_rows_in_partition(filled):
    rewrite(filled, COUNTS, lambda rows: rows.filter("n > 1"), [MONDAY])
    assert collect_sorted(filled.read(COUNTS)) == INITIAL_ROWS[:1]


@pytest.mark.parametrize(
    "step",
    [(Journal, "mark_staged"), (Store, "replace_days"), (Journal, "mark_published")],
)
def test_batch_is_applied_exactly_once_after_interruption(filled, step):
    with stopped_at(*step):
        rewrite(filled, COUNTS, count_up, [MONDAY], batch_id=0)
    for batch_id in (0, 0, 1):
        rewrite(filled, COUNTS, count_up, [MONDAY], batch_id)
    assert collect_sorted(filled.read(COUNTS), "n") == [(1,), (3,), (3,)]


def test_next_write_recovers_partition_lost_during_publish(spark, filled):
    with stopped_at(Journal, "mark_published"):
        rewrite(filled, COUNTS, count_up, [MONDAY])
    filled.replace_days(COUNTS, make_df(spark, COUNTS, []), [MONDAY])
    upsert(filled, COUNTS, make_df(spark, COUNTS, [(TUESDAY, "c", 9)]), [TUESDAY])
    assert collect_sorted(filled.read(COUNTS), "n") == [(1,), (2,), (2,), (9,)]


def test_append_ignores_committed_task_output_from_killed_job(spark, filled):
    stale_task_dir = Path(
        filled.path(COUNTS),
        "_temporary",
        "0",
        "task_20240507_0001_m_000000",
        f"day={TUESDAY}",
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("name string, n bigint", [("c", 1)]),
        stale_task_dir / "part-00000.parquet",
    )
    filled.append(
        COUNTS,
        filled.absent(
            COUNTS, make_df(spark, COUNTS, [(MONDAY, "a", 7), (TUESDAY, "c", 1)])
        ),
    )
    assert collect_sorted(filled.read(COUNTS)) == [*INITIAL_ROWS, (TUESDAY, "c", 1)]


def test_partitioned_append_rejects_unpartitioned_layout(spark, store):
    write_tables(Path(store.path(COUNTS)), {COUNTS: INITIAL_ROWS})
    assert collect_sorted(store.read(COUNTS, [MONDAY])) == INITIAL_ROWS[1:]
    with pytest.raises(ValueError, match="not laid out for updates"):
        store.append(COUNTS, make_df(spark, COUNTS, [(TUESDAY, "c", 1)]))
    assert collect_sorted(store.read(COUNTS)) == INITIAL_ROWS


def test_read_record_returns_none_for_truncated_json(spark, tmp_path):
    (tmp_path / "record.json").write_text('{"finished": ["lo')
    assert filesystem.read_record(spark, str(tmp_path / "record.json")) is None
