"""Tests for the streaming jobs with late data, duplicates and failures partway through a micro-batch."""

import random
import re
from functools import partial

import pyarrow.parquet as pq
import pytest

from heliofleet import Store
from heliofleet.functions.frames import union_all
from heliofleet.queries.streams import OUTAGE_ALERTS_SQL
from heliofleet.sources import journal
from heliofleet.sources.journal import Journal
from heliofleet.streaming import alerts, feeds, files, flags, last_seen
from heliofleet.streaming.runner import read_table_stream
from heliofleet.tables import (
    FLAGGED_DAYS,
    GENERATION,
    GENERATION_FEED,
    INVERTERS,
    QUARANTINE,
    WEATHER,
    WEATHER_FEED,
)
from tests.compare import assert_same_rows, run_sql
from tests.helpers import (
    make_time,
    make_df,
    collect_sorted,
    find_table_scans,
    session_options,
    get_downstream_operators,
    stopped_at,
    write_tables,
)

NOON, ONE, NEXT_WEEK = (
    str(time)
    for time in (make_time("12:00"), make_time("13:00"), make_time("12:00", day=8))
)
AROUND_MIDNIGHT = [make_time(f"23:{minute:02}") for minute in range(0, 60, 15)] + [
    make_time(f"0{minute // 60}:{minute % 60:02}", day=2) for minute in range(0, 90, 15)
]


@pytest.fixture
def inbox(spark, tmp_path):
    return Store(spark, str(tmp_path / "inbox"))


@pytest.fixture
def midnight_sun(spark, tmp_path):
    tables = {
        INVERTERS: [("a", 1), ("b", 1)],
        WEATHER: [(time, 1, 20, 25, 1) for time in AROUND_MIDNIGHT],
    }
    return Store(spark, write_tables(tmp_path / "base", tables))


def process_batch(start_query, source_store, table, rows):
    make_df(source_store.spark, table, rows).coalesce(2).write.parquet(
        source_store.path(table), mode="append"
    )
    start_query().awaitTermination()


def test_late_duplicates_are_dropped_and_replay_is_idempotent(inbox, store):
    start_query = partial(
        feeds.start_clean_generation, read_table_stream(inbox, GENERATION_FEED), store
    )
    process_batch(
        start_query,
        inbox,
        GENERATION_FEED,
        [(2, NOON, 1, "a", 2), (1, NOON, 1, "a", None), (3, NEXT_WEEK, 1, "a", 3)],
    )
    with stopped_at(Store, "replace_batch"):
        process_batch(
            start_query,
            inbox,
            GENERATION_FEED,
            [(4, NOON, 1, "a", 4), (5, ONE, 1, "a", 5), (6, NOON, None, "a")],
        )
    start_query().awaitTermination()
    assert collect_sorted(
        store.read(feeds.CLEAN_GENERATION), "arrival_id", "dc_power"
    ) == [(1, None), (3, 3), (5, 5)]
    assert collect_sorted(store.read(QUARANTINE), "arrival_id", "problem") == [
        (6, "no_plant")
    ]


def test_late_rows_are_deduplicated_without_shuffling_large_stored_partition(
    spark, store
):
    timestamp_expr = (
        "TIMESTAMP_NTZ'2024-05-01' + id * INTERVAL 1 SECOND AS reading_time"
    )
    existing_df = spark.range(172_800).selectExpr(timestamp_expr, "'a' AS inverter_id")
    store.replace(GENERATION, union_all([make_df(spark, GENERATION, []), existing_df]))
    late_df = make_df(
        spark, GENERATION, [(make_time("12:00"), "a"), (make_time("12:00"), "b")]
    )
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new_df = store.absent(GENERATION, late_df)
        operators = [
            op
            for op in get_downstream_operators(new_df, GENERATION)
            if "Join" in op or "Exchange" in op
        ]
        assert re.match("BroadcastHashJoin.*LeftSemi", operators[0])
        assert re.search(
            r"day=2024-05-01\].*GreaterThanOrEqual\(reading_time",
            find_table_scans(new_df, GENERATION)[0],
        )
        assert collect_sorted(new_df, "inverter_id") == [("b",)]


def test_interrupted_small_file_compaction_recovers_without_data_loss(
    inbox, store, monkeypatch
):
    monkeypatch.setattr(journal, "SPARE_FILES", 1)
    start_query = partial(
        feeds.start_clean_generation, read_table_stream(inbox, GENERATION_FEED), store
    )
    process_batch(start_query, inbox, GENERATION_FEED, [(1, NOON, 1, "a", 1)])
    with stopped_at(Journal, "mark_published"):
        process_batch(
            start_query,
            inbox,
            GENERATION_FEED,
            [(2, NOON, 1, "a", 2), (3, ONE, 1, "a", 3)],
        )
    start_query().awaitTermination()
    stored_df = store.read(feeds.CLEAN_GENERATION)
    assert (
        collect_sorted(stored_df, "arrival_id") == [(1,), (3,)]
        and len(stored_df.inputFiles()) == 1
    )


def test_reading_is_labelled_once_regardless_of_which_feed_arrives_first(inbox, store):
    start_query = partial(
        feeds.start_labelled_readings,
        read_table_stream(inbox, GENERATION_FEED),
        read_table_stream(inbox, WEATHER_FEED),
        store,
    )
    process_batch(
        start_query,
        inbox,
        GENERATION_FEED,
        [(1, NOON, 1, "a", 0, 0), (2, NOON, 2, "never paired", 0, 0)],
    )
    assert collect_sorted(store.read(feeds.LABELLED_READINGS)) == []
    with stopped_at(
        Store, "append", lambda _, table, df: table == feeds.LABELLED_READINGS
    ):
        process_batch(
            start_query,
            inbox,
            WEATHER_FEED,
            [(1, NOON, 1, 20, 25, 0.5), (2, NEXT_WEEK, 1, 20, 25, 0)],
        )
    process_batch(
        start_query,
        inbox,
        GENERATION_FEED,
        [(3, NEXT_WEEK, 1, "a", 9, 9), (4, NOON, 1, "a", 9, 9)],
    )
    assert collect_sorted(
        store.read(feeds.LABELLED_READINGS), "ac_power", "status"
    ) == [(0, "down"), (9, "suspect")]


def test_hourly_energy_includes_late_rows_and_ignores_duplicates(inbox, store):
    start_query = partial(
        feeds.start_hourly_energy, read_table_stream(inbox, GENERATION_FEED), store
    )
    process_batch(
        start_query,
        inbox,
        GENERATION_FEED,
        [(1, NOON, 1, "a", 0, 40), (2, ONE, 1, "a")],
    )
    with stopped_at(Store, "replace_days"):
        late_rows = [
            (3, NOON, 2, "a", 0, 999),
            (4, "1-5-2024 12:45", 1, "a", 0, 4),
            (5, NOON, 1, "b", 0, 8),
        ]
        process_batch(start_query, inbox, GENERATION_FEED, late_rows)
    start_query().awaitTermination()
    hourly_df = store.read(feeds.HOURLY_ENERGY).drop("day")
    assert collect_sorted(hourly_df) == [
        (1, make_time("12:00"), 3, 2, 13, 40),
        (1, make_time("13:00"), 1, 1, None, None),
    ]


def test_last_seen_counts_each_row_once_and_is_monotonic(inbox, store):
    start_query = partial(
        last_seen.start_last_seen, read_table_stream(inbox, GENERATION_FEED), store
    )
    process_batch(
        start_query,
        inbox,
        GENERATION_FEED,
        [(1, ONE, 1, "a", 0, None), (2, NOON, 1, "a", 0, 2), (3, NOON, 1, "b", 0, 3)],
    )
    with stopped_at(Journal, "mark_published"):
        process_batch(
            start_query,
            inbox,
            GENERATION_FEED,
            [(4, ONE, 2, "a", 0, 4), (5, NOON, 2, "a", 0, 5)],
        )
    start_query().awaitTermination()
    assert collect_sorted(store.read(last_seen.INVERTER_STATUS)) == [
        ("a", 1, make_time("13:00"), None, 4, 2, 0),
        ("b", 1, make_time("12:00"), 3, 1, 0, 60),
    ]


def test_late_rows_update_and_retract_flags(spark, inbox, store, midnight_sun):
    capacity_df = make_df(spark, "plant_id bigint, capacity_kw double", [(1, 400)])
    start_query = partial(
        flags.start_flagged_days,
        read_table_stream(inbox, GENERATION),
        midnight_sun,
        capacity_df,
        store,
    )

    def collect_flags():
        return collect_sorted(
            store.read(FLAGGED_DAYS).selectExpr(
                "day(day)", "inverter_id", "plant_avg_ratio", "lost_kwh"
            )
        )

    process_batch(
        start_query,
        inbox,
        GENERATION,
        [(AROUND_MIDNIGHT[slot], "a", 0, 0) for slot in (0, 4)],
    )
    assert collect_flags() == [(1, "a", 0, 100), (2, "a", 0, 100)]
    with stopped_at(
        Store, "replace_days", lambda _, table, *args: table == FLAGGED_DAYS
    ):
        process_batch(
            start_query,
            inbox,
            GENERATION,
            [
                (AROUND_MIDNIGHT[slot], inverter_id, 0, 400)
                for slot, inverter_id in enumerate("aaab", 1)
            ],
        )
    start_query().awaitTermination()
    assert collect_flags() == [(2, "a", 0.5, 100)]


def test_late_reading_merges_two_alerts_across_midnight(inbox, store, midnight_sun):
    start_query = partial(
        alerts.start_outage_alerts,
        read_table_stream(inbox, GENERATION),
        midnight_sun,
        store,
    )
    outage_rows = [(time, "a", 0, 0) for time in AROUND_MIDNIGHT]
    process_batch(
        start_query,
        inbox,
        GENERATION,
        outage_rows[:4]
        + outage_rows[5:]
        + [(time, "b", 0, 0) for time in AROUND_MIDNIGHT[:3]],
    )
    assert collect_sorted(store.read(alerts.OUTAGE_ALERTS), "alert_time") == [
        (make_time("23:45"),),
        (make_time("01:00", day=2),),
    ]
    with stopped_at(
        Store, "replace_days", lambda _, table, *args: table == alerts.OUTAGE_ALERTS
    ):
        process_batch(start_query, inbox, GENERATION, [outage_rows[4]])
    start_query().awaitTermination()
    merged_df = store.read(alerts.OUTAGE_ALERTS).drop("day")
    assert collect_sorted(merged_df) == [
        (1, "a", make_time("23:00"), make_time("23:45"), make_time("01:30", day=2), 2.5)
    ]


def test_alerts_are_independent_of_arrival_order(spark, inbox, store, awkward_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{awkward_dir}/generation.parquet").to_pylist()
    ]
    random.Random(1).shuffle(rows)
    start_query = partial(
        alerts.start_outage_alerts,
        read_table_stream(inbox, GENERATION),
        Store(spark, awkward_dir),
        store,
    )
    for batch_index in range(3):
        process_batch(start_query, inbox, GENERATION, rows[batch_index::3])
    assert_same_rows(
        store.read(alerts.OUTAGE_ALERTS).drop("day"),
        run_sql(OUTAGE_ALERTS_SQL, awkward_dir),
    )


def test_each_file_is_loaded_independently_and_exactly_once(store, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    header = "DATE_TIME,PLANT_ID,SOURCE_KEY,DC_POWER,AC_POWER\n"
    (input_dir / "Plant_2_Generation_Data.csv").write_text(
        f"{header}{NOON},1,a,1000,98\n{NOON},1,a,2000,196\n{header}"
    )
    with stopped_at(
        Store, "replace_batch", lambda _, table, *args: table == files.FILE_LEDGER
    ):
        files.start_file_loader(str(input_dir), store).awaitTermination()
    (input_dir / "Plant_1_Generation_Data.csv").write_text(
        f"{header}{NOON},1,a,50,49\n"
    )
    files.start_file_loader(str(input_dir), store).awaitTermination()

    ledger_columns = [
        "n_rows",
        "rejected_rows",
        "repeated_rows",
        "loaded_rows",
        "measure_sum",
    ]
    assert collect_sorted(store.read(files.FILE_LEDGER), *ledger_columns) == [
        (1, 0, 0, 1, 50),
        (3, 1, 1, 1, 100),
    ]
    assert collect_sorted(store.read(files.FILE_GENERATION), "dc_power") == [
        (50,),
        (100,),
    ]
    assert collect_sorted(store.read(QUARANTINE), "file_name", "line_no") == [
        ("Plant_2_Generation_Data.csv", 4)
    ]
