"""Tests for MinHash near-deduplication against a brute-force pairwise Jaccard reference."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from heliofleet.llm import queries
from heliofleet.llm.forest import LshForest
from heliofleet.llm.links import find_connected_components
from heliofleet.llm.minhash import build_shingle_sets
from heliofleet.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from heliofleet.scaling import limits
from tests.compare import assert_same_rows, run_sql
from tests.helpers import collect_sorted, session_options
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    mutate_words,
    reference_components,
    generate_words,
    table,
    with_conflicting_columns,
)


def brute_force_groups(texts, config):
    def build_shingles(words):
        starts = range(max(len(words) - config.shingle_words + 1, bool(words)))
        return {tuple(words[start : start + config.shingle_words]) for start in starts}

    shingle_sets = [
        build_shingles((text or "").encode().lower().split()) for text in texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= config.min_percent * len(x | y)
    ]
    component_ids = reference_components(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(texts))
    ]


def test_sample_document_groups_match_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_sql(queries.NEAR_DUPLICATE_DOCUMENTS_SQL, data_dir)
    assert_same_rows(queries.near_duplicate_documents(spark, data_dir), expected)


def test_dense_clusters_chains_and_templates_match_brute_force_without_broadcast(spark):
    rng = random.Random(1)
    cluster_base = generate_words(rng, 120)
    chain = generate_words(rng, 400)
    template = generate_words(rng, 80)
    texts = [
        *(mutate_words(rng, cluster_base, rng.randint(0, 11)) for _ in range(220)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 10)),
        *(
            " ".join(template + generate_words(rng, rng.randint(8, 24)))
            for _ in range(70)
        ),
        *(" ".join(generate_words(rng, 50)) for _ in range(30)),
    ]
    rng.shuffle(texts)
    config = NearDuplicateConfig(shingle_words=2, block_rows=16)
    with session_options(
        spark, {limits.BROADCAST_BYTES: "-1", limits.GROUP_ROWS: "150"}
    ):
        actual = collect_sorted(
            group_near_duplicates(
                table(spark, DOCUMENTS_SCHEMA, enumerate(texts)), config
            )
        )
    assert actual == brute_force_groups(texts, config)


def test_edge_case_texts_and_exact_threshold_with_more_partitions_than_rows_per_tree(
    spark,
):
    long_text = " ".join(map(str, range(300_000)))
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one ",
        "É",
        "é",
        "a b c d e",
        "A\vb\fc\rd e f",
        "a b c d x",
        "a b",
    ]
    texts += [
        long_text,
        f"{long_text} more",
        long_text[: len(long_text) // 2],
        "p q p q p",
        "q p q",
    ]
    config = NearDuplicateConfig(shingle_words=2)
    documents_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts)), "n_shingles", "component_id"
    )
    options = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_options(spark, options):
        actual = collect_sorted(group_near_duplicates(documents_df, config))
    assert actual == brute_force_groups(texts, config)
    assert [
        doc_id for doc_id, _, _, is_representative in actual if not is_representative
    ] == [4, 8, 12, 15]


def test_keeps_one_unchanged_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (None, "a"),
        (None, "a"),
        (4, None),
        (5, "c"),
    ]
    documents_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, "a"),
        (None, "a"),
        (1, "a"),
        (4, None),
        (5, "c"),
    ]
    assert (
        collect_sorted(drop_near_duplicates(table(spark, DOCUMENTS_SCHEMA, []))) == []
    )


def test_lsh_forest_splits_only_oversized_regions():
    labels = [
        [0, 1, 1],
        [0, 1, 1],
        [0, 1, 2],
        [0, 1, 3],
        [0, 2, 1],
        [0, 2, 2],
        [0, 3, 1],
        [1, 3, 1],
        [1, 4, 4],
    ]
    regions = replace(LshForest(), region_size=3).regions(np.array(labels, np.uint8))
    assert regions.tolist() == [0, 0, 1, 2, 3, 3, 4, 5, 5]


@pytest.mark.parametrize("n_words", [10, 1000])
def test_signature_match_rate_approximates_jaccard_similarity(n_words):
    words = [f"w{i}" for i in range(n_words)]
    texts = pa.array(
        [" ".join(words[: n_words * 9 // 10]), " ".join(words[n_words // 10 :])]
    )
    left, right = build_shingle_sets(texts, 1).signatures(4000)
    assert (left == right).mean() == pytest.approx(0.8, abs=0.03)


def test_connected_components_are_merged_across_partitions(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(400)]
    expected = reference_components(
        {node for a, b in edges if a != b for node in (a, b)}, edges
    )
    with session_options(spark, {limits.GROUP_ROWS: "100"}):
        assert (
            dict(
                collect_sorted(
                    find_connected_components(
                        table(spark, "a bigint, b bigint", edges).repartition(4)
                    )
                )
            )
            == expected
        )
