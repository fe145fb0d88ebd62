"""Tests for the physical plan properties that the jobs depend on at scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id

from heliofleet import Fleet, Store
from heliofleet.functions.frames import union_all
from heliofleet.operators import model
from heliofleet.operators.readings import (
    get_daylight_readings,
    join_weather_by_day,
    join_inverters,
)
from heliofleet.plans import analysis, load
from heliofleet.queries import (
    dashboard,
    feeds,
    files,
    gaps,
    losses,
    outages,
    readings,
    trends,
)
from heliofleet.scaling import limits
from heliofleet.scaling.sequences import find_gaps
from heliofleet.tables import GENERATION, PERFORMANCE
from tests.helpers import (
    CLUSTER_SCALE_CONF,
    get_downstream_shuffle_keys,
    get_plan_text,
    collect_sorted,
    session_options,
)


@pytest.fixture
def plan_of(spark, awkward_dir):
    return lambda query: get_plan_text(query(spark, awkward_dir))


def day_sums(spark, data_dir):
    fleet = Fleet.read(spark, data_dir)
    return model.day_sums(
        get_daylight_readings(fleet.generation, fleet.inverters, fleet.weather),
        with_calibration=True,
    )


def reading_gaps(spark, data_dir):
    return find_gaps(Fleet.read(spark, data_dir).generation, ["inverter_id"], 1800)


def test_daily_metrics_scan_generation_once_with_column_pruning(plan_of):
    plan = plan_of(day_sums)
    assert plan.count("generation.parquet") == 1
    assert (
        "struct<reading_time:timestamp_ntz,inverter_id:string,ac_power:double>" in plan
    )
    assert "GreaterThan(irradiation,0.0)" in plan
    assert "generation.parquet" not in plan_of(losses.flagged_days)


def test_daily_sums_reuse_weather_join_partitioning(spark, plan_of):
    with session_options(spark, CLUSTER_SCALE_CONF):
        post_join_plan, _ = re.split(
            r"Join \[plant_id\S+ day\S+ _shard", plan_of(day_sums)
        )
    assert "Aggregate" in post_join_plan and "Exchange" not in post_join_plan


def test_outage_predicates_are_pushed_down_to_both_scans(plan_of):
    plan = plan_of(readings.check_outages)
    assert "EqualTo(ac_power,0.0)" in plan and "GreaterThan(irradiation,0.1)" in plan
    assert "TakeOrderedAndProject" in plan


def test_base_tables_are_not_force_broadcast(spark, plan_of):
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in plan_of(readings.label_readings)
    with session_options(spark, CLUSTER_SCALE_CONF):
        broadcast_columns = re.findall(
            r"BroadcastExchange.*\n.*\n.*?\[(\w+)#.*,(\w+)#",
            plan_of(readings.check_status_counts),
        )
    # Only the bounded lists of hot inverter and plant keys are broadcast, to both sides of their salted joins.
    assert (
        sorted(broadcast_columns)
        == [("inverter_id", "_shards")] * 2 + [("plant_id", "_shards")] * 2
    )


def skewed_fleet(spark, data_dir):
    """Return the fleet skewed by one inverter that logs a reading every second."""
    fleet = Fleet.read(spark, data_dir)
    timestamp_expr = "TIMESTAMP_NTZ'2023-01-01' + id * INTERVAL 1 SECOND"
    hot_key_df = spark.range(100_000).selectExpr(
        f"{timestamp_expr} AS reading_time", "'a' AS inverter_id"
    )
    return replace(fleet, generation=union_all([fleet.generation, hot_key_df]))


def test_inverter_join_allows_aqe_skew_optimization(spark, awkward_dir, capsys):
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_options(spark, options):
        sums_df = model.day_sums(skewed_fleet(spark, awkward_dir).readings)
        sums_df.collect()
        sums_df.explain()
    assert re.search(r"Join\(skew=true\) \[inverter_id", capsys.readouterr().out)


def test_salting_splits_hot_inverter_and_plant_keys_without_aqe(spark, awkward_dir):
    def get_max_partition_share(df):
        sizes = [
            size
            for (size,) in collect_sorted(
                df.groupBy(spark_partition_id()).count(), "count"
            )
        ]
        return max(sizes) / sum(sizes)

    fleet = skewed_fleet(spark, awkward_dir)
    round_robin_id = expr(
        "array('a', 'A', 'a ', 'Ä', 'b', 'c')[second(reading_time) % 6]"
    )
    hot_plant_df = fleet.generation.withColumn("inverter_id", round_robin_id)
    with session_options(
        spark,
        CLUSTER_SCALE_CONF
        | {"spark.sql.adaptive.enabled": "false", limits.GROUP_ROWS: "2000"},
    ):
        assert (
            get_max_partition_share(join_inverters(fleet.generation, fleet.inverters))
            < 0.3
        )
        assert (
            get_max_partition_share(
                join_weather_by_day(
                    hot_plant_df, fleet.inverters, fleet.weather, "left"
                )
            )
            < 0.5
        )


def test_flagging_shuffles_readings_and_model_output_twice_on_same_keys(
    spark, awkward_dir, store
):
    base_store = Store(spark, awkward_dir)
    analysis.store_expected_power(base_store, store)
    with session_options(spark, CLUSTER_SCALE_CONF):
        totals_df = model.compute_day_totals_from_scored(
            analysis.read_scored_readings(base_store, store).filter("scored")
        )
        shuffle_keys = [
            get_downstream_shuffle_keys(totals_df, table)
            for table in (GENERATION, PERFORMANCE)
        ]
    assert (
        shuffle_keys == [[["inverter_id", "_shard"], ["plant_id", "day", "_shard"]]] * 2
    )


def test_load_parses_and_stages_each_feed_once(spark, awkward_dir, store, monkeypatch):
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        writes.append((path, get_plan_text(writer._df)))
        original_parquet(writer, path, **options)

    exports_dir = files.restore_exports(spark, awkward_dir)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    load.load_feeds(*feeds.read_feeds(spark, awkward_dir), store)
    load.load_exports(exports_dir, store)
    staging_plans = [plan for path, plan in writes if not path.startswith(store.root)]
    assert [
        len(re.findall(r"FileScan text|_feed\.parquet", plan)) for plan in staging_plans
    ] == [1] * 4
    assert [
        plan
        for _, plan in writes
        if re.search(r"RLIKE|FileScan text|_feed\.parquet", plan)
    ] == staging_plans


def test_daily_metrics_do_not_scan_calibration_readings(plan_of):
    assert "implied_kw" not in plan_of(losses.flagged_days)
    assert not re.search("ac_power|ExistingRDD", plan_of(dashboard.inverter_days))


def test_dedup_aggregates_before_single_shuffle_and_parses_timestamps_once(plan_of):
    plan = plan_of(feeds.dedup_generation)
    assert (
        plan.count("Exchange") == 1 and "partial_min_by" in plan and "Sort" not in plan
    )
    assert plan.count("RLIKE") == 1


def test_sample_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(readings.daylight_sample)
    )


@pytest.mark.parametrize(
    "query",
    [
        reading_gaps,
        gaps.stuck_weather_sensors,
        gaps.reconcile_yield_counters,
        outages.inverter_reliability,
    ],
)
def test_time_series_shuffle_key_includes_day(plan_of, query):
    first_shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", plan_of(query)
    )[-1]
    assert "day#" in first_shuffle_keys


@pytest.mark.parametrize(
    "query",
    [readings.check_completeness, trends.flag_threshold_sweep, gaps.unreported_energy],
)
def test_fleet_wide_metrics_and_grids_avoid_cross_joins(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(query))
