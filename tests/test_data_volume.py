"""Tests for how often jobs shuffle readings and how much data each task has to hold."""

import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from heliofleet import Fleet, Store
from heliofleet.operators import causes, cleaning, gaps
from heliofleet.plans import analysis
from heliofleet.queries.catalog import discover_queries
from heliofleet.scaling import joins, limits
from heliofleet.streaming import feeds
from heliofleet.streaming.runner import read_table_stream
from heliofleet.tables import (
    GENERATION,
    GENERATION_FEED,
    INVERTERS,
    PLANTS,
    WEATHER,
    WEATHER_FEED,
)
from tests.helpers import (
    make_time,
    get_downstream_shuffle_keys,
    make_df,
    get_plan_text,
    collect_sorted,
    session_options,
    get_downstream_operators,
    write_tables,
)

EDGE_CASE_TIMES = [
    start + step * timedelta(minutes=15) + timedelta(microseconds=delay)
    for start in (make_time("00:00"), datetime.fromisoformat("1969-12-31 12:00"))
    for step in range(70)
    for delay in (0, 1, 7_000_000)
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write base tables for one plant, plus feeds with a duplicate reading, later readings and a new plant."""
    feed_keys = [
        (str(make_time("12:00", day)), plant) for day in (1, 2, 3) for plant in (1, 2)
    ]
    rows_by_table = {
        PLANTS: [(1,)],
        INVERTERS: [("i1", 1)],
        GENERATION: [(make_time("12:00"), "i1", 400, 400)],
        WEATHER: [(make_time("12:00"), 1, 20, 25, 1)],
        GENERATION_FEED: [
            (n, time, plant, f"i{plant}", 300, 300)
            for n, (time, plant) in enumerate(feed_keys)
        ],
        WEATHER_FEED: [
            (n, time, plant, 20, 25, 1) for n, (time, plant) in enumerate(feed_keys)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("tables"), rows_by_table)


@pytest.fixture
def writes_of(spark, tables, monkeypatch):
    """Provide a function that runs a query on the large-input code path and returns a table's write plans."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        writes.append((Path(path).stem, get_plan_text(writer._df)))
        original_parquet(writer, path, **options)

    def get_write_plans(query, table):
        with session_options(spark, {limits.GROUP_ROWS: "1"}):
            discover_queries()[query](spark, tables)
        plans = [plan for name, plan in writes if name == table]
        assert plans
        return plans

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return get_write_plans


def find_shuffles(plans):
    return re.findall(r"\bExchange (\w+)", "\n".join(plans))


def test_large_key_lookups_are_exact_for_aligned_and_unaligned_timestamps(
    spark, store, at_any_size
):
    stored_keys = {(time, "a") for time in EDGE_CASE_TIMES[::2]}
    incoming_keys = {
        (time, inverter) for time in EDGE_CASE_TIMES[::5] for inverter in "aA"
    }
    store.replace(GENERATION, make_df(spark, GENERATION, stored_keys))
    incoming_df = make_df(spark, GENERATION, incoming_keys)
    with session_options(spark, {limits.GROUP_ROWS: "10"}):
        assert collect_sorted(
            store.absent(GENERATION, incoming_df), *GENERATION.key
        ) == sorted(incoming_keys - stored_keys)
        duplicate_keys_df = incoming_df.union(incoming_df).select(*GENERATION.key)
        assert collect_sorted(
            store.matching(GENERATION, duplicate_keys_df), *GENERATION.key
        ) == sorted(incoming_keys & stored_keys)


def test_labelled_readings_are_written_without_shuffle(writes_of):
    assert find_shuffles(writes_of("stream_label_readings", "labelled_readings")) == []


def test_merge_does_not_reshuffle_copied_or_cleaned_readings(writes_of):
    assert find_shuffles(writes_of("merge_late_readings", "generation")) == []


def test_restatement_does_not_repeat_deduplication_on_insert(writes_of):
    assert find_shuffles(writes_of("restate_daily_performance", "generation")) == []


def test_new_plants_are_staged_and_published_without_another_shuffle(writes_of):
    assert find_shuffles(writes_of("append_new_plants", "generation")) == []


def test_serving_does_not_repeat_deduplication_on_insert(writes_of):
    assert find_shuffles(writes_of("serve_stored_model", "generation")) == []


def test_stuck_sensor_detection_shuffles_by_plant_day_and_ends_runs_on_any_value_change(
    spark, tables
):
    assert get_downstream_shuffle_keys(
        discover_queries()["stuck_weather_sensors"](spark, tables), WEATHER
    )[0] == ["plant_id", "day"]
    temperatures = [5, 5, 6, 7, 5, 5, 8, 9, 9, 1, 2, 3, None, 3, 3, 4]
    rows = [
        (make_time("00:00") + timedelta(hours=6 * n), 1, value, None, 0)
        for n, value in enumerate(temperatures)
    ]
    weather_df = make_df(spark, WEATHER, rows)
    stuck_df = gaps.stuck_weather_sensors(weather_df, min_readings=2)
    assert collect_sorted(stuck_df, "stuck_value", "n_readings") == [
        (3, 2),
        (5, 2),
        (5, 2),
        (9, 2),
    ]
    assert gaps.stuck_weather_sensors(weather_df, min_readings=1).count() == 11


def test_loss_report_stages_both_clean_feeds_as_range_partitioned_parquet(writes_of):
    plans = [
        plan
        for plan in writes_of("feed_loss_report", "rows")
        if "_feed.parquet" in plan
    ]
    assert find_shuffles(plans) == ["rangepartitioning"] * 2


def test_affected_hours_are_broadcast_as_one_row_per_day(
    spark, store, tmp_path, monkeypatch
):
    def fail_on_salted_join(*_):
        raise AssertionError("The stored readings were shuffled.")

    monkeypatch.setattr(joins, "salted_join", fail_on_salted_join)
    source_store = Store(spark, str(tmp_path / "inbox"))
    rows = [(hour, str(make_time(f"{hour:02}:30")), 1, "a", 4, 4) for hour in range(24)]
    make_df(spark, GENERATION_FEED, rows).write.parquet(
        source_store.path(GENERATION_FEED)
    )
    with session_options(spark, {limits.BROADCAST_BYTES: "100"}):
        feeds.start_hourly_energy(
            read_table_stream(source_store, GENERATION_FEED), store
        ).awaitTermination()
    assert collect_sorted(store.read(feeds.HOURLY_ENERGY), "actual_kwh") == [(1,)] * 24


def test_full_load_deduplicates_and_clusters_by_day_in_one_shuffle(writes_of):
    assert find_shuffles(writes_of("refresh_base_tables", "generation")) == [
        "rangepartitioning"
    ]


@pytest.fixture
def tasks_of(spark, tables, monkeypatch):
    """Provide a function returning a query's bytes per scan and shuffle task and shuffle partitions at 600 MiB."""

    def get_task_config(query):
        session = spark.newSession()
        size_tasks = limits.size_tasks
        monkeypatch.setattr(
            limits, "size_tasks", lambda session, _: size_tasks(session, 600 * 2**20)
        )
        discover_queries()[query](session, tables)
        return [
            session.conf.get(option)
            for option in (*limits.TASK_SIZES, limits.INITIAL_PARTITIONS)
        ]

    return get_task_config


def test_partition_count_grows_with_table_size_and_explicit_task_sizes_are_preserved(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    for table_bytes, partitions in [(0, 8), (2**30, 512), (2**33, 4096), (2**30, 4096)]:
        limits.size_tasks(session, table_bytes)
        assert f", {partitions}), ENSURE_REQUIREMENTS" in get_plan_text(
            session.range(99).selectExpr("id % 3").distinct()
        )
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"


def test_deduplication_uses_small_tasks_for_large_input(tasks_of):
    assert tasks_of("dedup_generation") == ["16m", "16m", "300"]


def test_clean_readings_are_written_without_shuffle(writes_of):
    assert find_shuffles(writes_of("stream_dedup_generation", "clean_generation")) == []


def test_flagging_uses_small_tasks_for_large_input(tasks_of):
    assert tasks_of("flag_issues") == ["16m", "16m", "300"]


def test_feed_audit_uses_small_tasks_for_large_input(tasks_of):
    assert tasks_of("audit_feed_constraints") == ["16m", "16m", "300"]


def test_feed_is_not_shuffled_by_reading_time_before_daily_aggregation(writes_of):
    (plan,) = writes_of("score_feed_with_stored_capacity", "rows")
    assert not re.search(r"Exchange hashpartitioning\([^)]*reading_time", plan)


def test_loss_waterfall_uses_small_tasks_for_large_input(tasks_of):
    assert tasks_of("plant_loss_waterfall") == ["16m", "16m", "300"]


def test_inverter_clipping_uses_small_tasks_for_large_input(tasks_of):
    assert tasks_of("inverter_clipping") == ["16m", "16m", "300"]


def generate_duplicate_rows():
    """Return synthetic feed rows with 1-3 copies per key, both date formats and varied values, including null and NaN."""
    values = [None, float("nan"), 1.0, 1.0, 2.0]
    keys = [
        (make_time(f"{hour:02}:00", day), inverter)
        for day in (1, 2)
        for hour in (0, 12, 23)
        for inverter in ("a", "A", "a ")
    ]
    raw_keys = [
        (time.strftime("%d-%m-%Y %H:%M") if copy_index else str(time), inverter)
        for n, (time, inverter) in enumerate(keys)
        for copy_index in range(1 + n % 3)
    ] + [("never", "a"), (str(make_time("12:00")), None)]
    return [
        (n * 17 % 41, raw_time, n % 2, inverter, values[n % 5], 5.0)
        for n, (raw_time, inverter) in enumerate(raw_keys)
    ]


@pytest.fixture
def resent(tmp_path):
    weather_rows = [
        (n, raw_time, len(inverter or ""), value, 25, 1)
        for n, raw_time, _, inverter, value, _ in generate_duplicate_rows()
    ]
    return write_tables(
        tmp_path / "resent",
        {GENERATION_FEED: generate_duplicate_rows(), WEATHER_FEED: weather_rows},
    )


def find_materializing_operators(operators):
    """Return the names of the plan operators that shuffle rows or buffer them in memory."""
    return re.findall(r"\b(Exchange|Sort|\w+Aggregate)\b", "\n".join(operators))


@pytest.mark.parametrize(
    ("query", "table"),
    [("dedup_generation", GENERATION_FEED), ("dedup_weather", WEATHER_FEED)],
)
def test_large_feed_deduplication_partitions_by_day_and_sorts_once(
    spark, resent, query, table
):
    small_path_df = discover_queries()[query](spark, resent)
    with session_options(spark, {limits.GROUP_ROWS: "10"}):
        large_path_df = discover_queries()[query](spark, resent)
    assert find_materializing_operators(
        get_downstream_operators(large_path_df, table)
    ) == ["Exchange", "Sort"]
    assert get_downstream_shuffle_keys(large_path_df, table) == [
        [large_path_df.columns[1], "day"]
    ]
    assert large_path_df.dtypes == small_path_df.dtypes and collect_sorted(
        large_path_df
    ) == collect_sorted(small_path_df)


def test_large_feed_with_hot_key_is_partially_aggregated_before_shuffle(
    spark, tmp_path
):
    hot_key_rows = [(100 + n, str(make_time("12:00")), 1, "b", n, n) for n in range(50)]
    store = Store(
        spark,
        write_tables(
            tmp_path, {GENERATION_FEED: generate_duplicate_rows() + hot_key_rows}
        ),
    )
    with session_options(spark, {limits.GROUP_ROWS: "10"}):
        deduped_df = cleaning.dedup_generation(store.read(GENERATION_FEED))
    assert find_materializing_operators(
        get_downstream_operators(deduped_df, GENERATION_FEED)
    ) == ["HashAggregate", "Exchange", "HashAggregate"]
    assert collect_sorted(
        deduped_df.filter("inverter_id = 'b'"), "arrival_id", "ac_power", "copies"
    ) == [(100, 0, 50)]


def test_large_micro_batch_is_deduplicated_with_one_sort_and_staged_sorted(writes_of):
    for plan in writes_of("stream_dedup_generation", "rows"):
        assert find_materializing_operators([plan]) == ["Sort", "Exchange"]
        assert re.search(r"Sort \[inverter_id[^,]*, reading_time", plan)


def test_large_micro_batches_keep_first_arrival_within_and_across_batches(
    spark, resent
):
    expected = collect_sorted(
        discover_queries()["dedup_generation"](spark, resent).drop("copies")
    )
    with session_options(spark, {limits.GROUP_ROWS: "6"}):
        assert (
            collect_sorted(discover_queries()["stream_dedup_generation"](spark, resent))
            == expected
        )


def test_new_readings_are_not_shuffled_when_duplicates_exceed_broadcast_limit(
    spark, store, tmp_path
):
    incoming_keys = [
        (time, f"i{n}") for time in EDGE_CASE_TIMES[:30] for n in range(40)
    ]
    store.replace(GENERATION, make_df(spark, GENERATION, incoming_keys[::7]))
    incoming_df = Store(
        spark, write_tables(tmp_path / "sent", {GENERATION: incoming_keys})
    ).read(GENERATION)
    with session_options(
        spark, {limits.GROUP_ROWS: "100", limits.BROADCAST_BYTES: "2400"}
    ):
        new_df = store.absent(GENERATION, incoming_df)
    assert collect_sorted(new_df, *GENERATION.key) == sorted(
        set(incoming_keys) - set(incoming_keys[::7])
    )
    first_branch = get_plan_text(new_df).split("FileScan")[0]
    assert "Union" in first_branch and find_shuffles([first_branch]) == []


@pytest.fixture
def nothing_broadcast(spark):
    """Simulate large-table joins by disabling broadcasts and AQE's conversion to shuffled hash joins."""
    options = {
        limits.BROADCAST_BYTES: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
    }
    with session_options(spark, options):
        yield


def test_flagging_sorts_readings_only_once_after_weather_join(
    spark, tables, store, nothing_broadcast
):
    base_store = Store(spark, tables)
    analysis.store_expected_power(base_store, store)
    scored_df = analysis.read_scored_readings(base_store, store)
    assert find_materializing_operators(
        get_downstream_operators(scored_df, GENERATION)
    ) == ["Exchange", "Exchange", "Sort"]
    assert collect_sorted(scored_df, "inverter_id", "expected_ac", "scored") == [
        ("i1", 400, True)
    ]


def test_large_feed_audit_sorts_each_feed_once_without_grouping_by_reading(
    spark, resent
):
    small_path_df = discover_queries()["audit_feed_constraints"](spark, resent)
    with session_options(spark, {limits.GROUP_ROWS: "10"}):
        large_path_df = discover_queries()["audit_feed_constraints"](spark, resent)
    plan = get_plan_text(large_path_df)
    assert not re.search(r"Aggregate\(keys=\[[^\]]*reading_time", plan)
    assert len(re.findall(r"Sort \[[^\]]*reading_time", plan)) == 2
    assert collect_sorted(large_path_df) == collect_sorted(small_path_df)
    assert ("generation", "repeated_key", 18, False) in collect_sorted(large_path_df)


def test_losses_are_aggregated_by_day_before_sorting(spark, tables, nothing_broadcast):
    operators = get_downstream_operators(
        Fleet.read(spark, tables).loss_causes, GENERATION
    )
    weather_join_index = next(
        n
        for n, operator in enumerate(operators)
        if re.search(r"Join \[plant_id", operator)
    )
    assert find_materializing_operators(operators[weather_join_index:])[:3] == [
        "HashAggregate",
        "HashAggregate",
        "Sort",
    ]


def test_equal_readings_at_the_ceiling_each_count_as_clipped(spark):
    schema = (
        "reading_time timestamp_ntz, plant_id bigint, inverter_id string, ceiling_kw double, ac_power double, "
        "expected_ac double, module_temp double, irradiation double, status string"
    )
    power_by_day = {
        1: [(60, 60), (100, 120), (100, 120), (100, 140), (10, 20)],
        2: [(100, 125), (100, 150), (100, 150)],
    }
    rows = [
        (make_time(f"1{hour}:00", day), 1, "a", 100, actual, expected, 25, 1, "ok")
        for day, pairs in power_by_day.items()
        for hour, (actual, expected) in enumerate(pairs)
    ]
    (result,) = collect_sorted(
        causes.loss_causes(make_df(spark, schema, rows)),
        "hours_clipped",
        "clipping_kwh",
        "actual_kwh",
    )
    assert result == pytest.approx((6 / 4, (80 + 40) / 4, 670 / 4))


def test_inverter_clipping_pushes_down_non_null_ceiling_filter(spark, tables):
    plan = get_plan_text(discover_queries()["inverter_clipping"](spark, tables))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(ceiling_kw\)", plan)
