"""Check the skew-resistant primitives against brute-force reference implementations."""

import itertools
import math
import random
from datetime import timedelta
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from heliofleet.scaling import graphs, limits, quantiles
from heliofleet.scaling.checkpoints import checkpoint_with_stats, get_checkpoint_folder
from heliofleet.scaling.concurrency import run_concurrently
from heliofleet.scaling.joins import join_lookup
from heliofleet.scaling.sequences import find_gaps, find_runs, with_neighbours
from tests.helpers import (
    CLUSTER_SCALE_CONF,
    assert_size_estimate_is_bounded,
    make_time,
    make_df,
    collect_sorted,
    session_options,
)


def test_cluster_requires_shared_checkpoint_dir():
    def make_stub_session(master, checkpoint_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        )

    assert (
        get_checkpoint_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_stub_session("yarn", None))


def test_checkpoint_size_accounts_for_long_strings(spark):
    checkpoint = checkpoint_with_stats(
        make_df(spark, "id bigint, text string", [(1, "x" * 5000), (2, None)]),
        top="max(id)",
    )
    assert (checkpoint.n_rows, checkpoint.figures) == (2, {"top": 2})
    assert 5000 < checkpoint.n_bytes < 5100


def test_run_concurrently_raises_only_after_other_actions_finish(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(spark, at_any_size, how):
    keys = [1] * 200 + [None] * 30 + [2, 3, 3]
    df = make_df(
        spark,
        "key bigint, inverter_id string",
        [(key, str(i)) for i, key in enumerate(keys)],
    )
    labels = [(1, "hot"), (1, "twice"), (3, "cold"), (4, "unused"), (None, "unmatched")]
    lookup_df = make_df(spark, "key bigint, label string", labels)
    assert collect_sorted(join_lookup(df, lookup_df, ["key"], how)) == collect_sorted(
        df.join(lookup_df, "key", how)
    )


def test_join_lookup_salts_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    with session_options(
        spark, {**CLUSTER_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        df = spark.range(6000).selectExpr(
            "if(id < 4000, 0, id) AS key", "id AS inverter_id"
        )
        joined_df = join_lookup(df, spark.range(6000).toDF("key"), ["key"], "inner")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1200


@pytest.mark.parametrize("quantile", [0.5, 0.9, 1.0])
def test_exact_quantile_matches_numpy(spark, at_any_size, monkeypatch, quantile):
    monkeypatch.setattr(quantiles, "BINS", 16)
    rng = random.Random(1)
    groups = [
        [1, 2, 3, 10],
        [7],
        [rng.gauss(1000, 1) for _ in range(900)] + [-1e308, 1e12, None],
        [5] * 100,
        [0] * 90 + [1] * 10,
        [rng.choice([-1, -0.0, 0.0, 2]) for _ in range(60)],
        [5e-324 * rng.randrange(40) for _ in range(50)],
    ]
    df = make_df(
        spark,
        "key bigint, x double",
        [(9, None), *((key, x) for key, xs in enumerate(groups) for x in xs)],
    )
    non_null_groups = [[x for x in xs if x is not None] for xs in groups]
    expected = [
        (key, len(xs), pytest.approx(np.quantile(xs, quantile), rel=1e-14))
        for key, xs in enumerate(non_null_groups)
    ]
    assert collect_sorted(quantiles.exact_quantile(df, ["key"], "x", quantile)) == [
        *expected,
        (9, 0, None),
    ]


def test_large_group_quantile_bounds_converge_despite_infinities(spark):
    values = [-math.inf, math.inf, *(math.sqrt(i) for i in range(20_000))]
    with session_options(spark, {limits.GROUP_ROWS: "100"}):
        df = make_df(
            spark, "key bigint, value double", [(1, value) for value in values]
        )
        bounds = quantiles._find_large_group_bounds(df, ["key"], 0.9).rows.first()
    assert bounds.low <= np.quantile(values, 0.9) <= bounds.high
    assert sum(bounds.low < value < bounds.high for value in values) <= 100


@pytest.fixture(scope="module")
def series():
    """Generate three time series with low, medium and high change rates, at intervals from one second to days."""
    rng = random.Random(3)
    rows = []
    for key, change_probability in enumerate([0.02, 0.2, 0.7]):
        time, value = make_time("23:00"), 1
        for _ in range(300):
            time += timedelta(
                seconds=rng.choice([1, 3600, 3600, 3600, 7200, 7200, 7201, 200_000])
            )
            value = (
                rng.choice([1, 2, None]) if rng.random() < change_probability else value
            )
            rows.append((key, time, value, rng.randrange(10)))
    return rows


SERIES_SCHEMA = "key bigint, reading_time timestamp_ntz, value bigint, weight bigint"


@pytest.mark.parametrize(
    ("max_step", "min_readings"), [(None, 1), (None, 5), (7200, 1)]
)
def test_runs_are_merged_across_days(spark, series, max_step, min_readings):
    expected_runs = [[series[0]]]
    for prev_row, row in itertools.pairwise(series):
        within_max_step = (
            max_step is None or (row[1] - prev_row[1]).total_seconds() <= max_step
        )
        if not (within_max_step and row[0] == prev_row[0] and row[2] == prev_row[2]):
            expected_runs.append([])
        expected_runs[-1].append(row)
    runs_df = find_runs(
        make_df(spark, SERIES_SCHEMA, series),
        ["key"],
        same=["value"],
        max_step_seconds=max_step,
        min_readings=min_readings,
        totals={"weight": "sum(weight)"},
    )
    assert collect_sorted(
        runs_df, "key", "first_time", "value", "last_time", "n_readings", "weight"
    ) == [
        (*run[0][:3], run[-1][1], len(run), sum(row[3] for row in run))
        for run in expected_runs
        if len(run) >= min_readings
    ]


def test_gaps_are_found_within_and_across_days(spark, series):
    assert collect_sorted(
        find_gaps(make_df(spark, SERIES_SCHEMA, series), ["key"], 7200)
    ) == [
        (row[0], prev_row[1], row[1])
        for prev_row, row in itertools.pairwise(series)
        if row[0] == prev_row[0] and (row[1] - prev_row[1]).total_seconds() >= 7200
    ]


def test_neighbours_are_found_at_any_distance(spark, series):
    anchors = [row[:2] for row in series if row[2] == 2]
    probes = [row[:2] for row in series if row[2] != 2] + [(9, make_time("12:00"))]
    schema = "key bigint, reading_time timestamp_ntz"
    neighbours_df = with_neighbours(
        make_df(spark, schema, probes), make_df(spark, schema, anchors), ["key"]
    )
    assert collect_sorted(
        neighbours_df,
        "key",
        "reading_time",
        "before.reading_time",
        "after.reading_time",
    ) == [
        (
            key,
            time,
            max(
                (
                    anchor_time
                    for anchor_key, anchor_time in anchors
                    if anchor_key == key and anchor_time < time
                ),
                default=None,
            ),
            min(
                (
                    anchor_time
                    for anchor_key, anchor_time in anchors
                    if anchor_key == key and anchor_time > time
                ),
                default=None,
            ),
        )
        for key, time in probes
    ]


def reference_components(edges):
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(
        (node, min(group)) for group in groups if len(group) > 1 for node in group
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = [f"n{i}" for i in random.Random(4).sample(range(120), 120)]
    edges = [
        *itertools.pairwise(chain),
        *(("z", f"leaf{i}") for i in range(50)),
        ("self", "self"),
    ]
    components_df = graphs.connected_components(
        make_df(spark, "a string, b string", edges)
    )
    assert collect_sorted(components_df) == reference_components(edges)
    assert_size_estimate_is_bounded(components_df)


@pytest.fixture(scope="module")
def memberships():
    """Generate sparse random memberships, with one high-degree event and one high-degree member."""
    rng = random.Random(5)
    events_by_member = {
        f"m{i}": {f"e{rng.randrange(120)}" for _ in range(3)} for i in range(80)
    }
    for member in rng.sample(sorted(events_by_member), 25):
        events_by_member[member].add("everywhere")
    events_by_member["busy"] = {f"e{i}" for i in range(0, 120, 4)}
    return events_by_member


def find_pairs_sharing_two_events(events_by_member):
    return [
        (a, b)
        for a, b in itertools.combinations(events_by_member, 2)
        if len(events_by_member[a] & events_by_member[b]) >= 2
    ]


def make_memberships_df(spark, events_by_member):
    pairs = [
        (member, event)
        for member in events_by_member
        for event in events_by_member[member]
    ]
    return make_df(spark, "member string, event string", pairs)


def test_groups_match_pairwise_comparison(spark, memberships):
    groups_df = graphs.group_by_two_shared_events(
        make_memberships_df(spark, memberships)
    )
    assert collect_sorted(groups_df) == reference_components(
        find_pairs_sharing_two_events(memberships)
    )


def test_four_cycle_search_alone_finds_all_components(spark, at_any_size, memberships):
    edges = collect_sorted(
        graphs._four_cycle_links(make_memberships_df(spark, memberships))
    )
    assert reference_components(edges) == reference_components(
        find_pairs_sharing_two_events(memberships)
    )


def test_dense_memberships_skip_four_cycle_search(spark, monkeypatch):
    monkeypatch.delattr(graphs, "_four_cycle_links")
    dense_df = spark.range(40_000).selectExpr(
        "string(id DIV 100) AS member", "string(id % 100) AS event"
    )
    groups_df = graphs.group_by_two_shared_events(
        dense_df.filter("pmod(hash(member, event), 20) > 0")
    )
    assert collect_sorted(groups_df.groupBy("component").count()) == [("0", 400)]
