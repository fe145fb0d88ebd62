"""Tests for near-duplicate embedding detection, using brute-force cosine similarity as the reference."""

import numpy as np
import pytest

from heliofleet.llm import queries
from heliofleet.llm.embeddings import (
    CellIndexConfig,
    drop_similar_embeddings,
    group_similar_embeddings,
)
from tests.compare import assert_same_rows, run_sql
from tests.helpers import collect_sorted
from tests.llm.corpus import reference_components, table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_adjacency(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_sample_vector_groups_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert_same_rows(
        queries.similar_embeddings(spark, data_dir),
        run_sql(queries.SIMILAR_EMBEDDINGS_SQL, data_dir),
    )


def test_recall_of_pairs_just_above_threshold_with_many_cells(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(3000, 64))
    vectors = np.vstack([originals, originals + 0.3 * rng.normal(size=originals.shape)])
    expected = brute_force_adjacency(vectors).sum(axis=1)
    groups_df = group_similar_embeddings(
        table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors)),
        index=CellIndexConfig(cell_size=16),
    )
    actual = np.array(collect_sorted(groups_df, "vec_id", "n_links"))[:, 1]
    assert (
        expected.sum() > 4000
        and (actual <= expected).all()
        and actual.sum() >= 0.98 * expected.sum()
    )


@pytest.mark.parametrize("block_rows", [40, 2048])
def test_counts_are_exact_for_dense_clusters_of_duplicates_and_near_duplicates(
    spark, block_rows
):
    rng = np.random.default_rng(2)
    tight_centre, loose_centre, duplicate = rng.normal(size=(3, 32))
    clusters = [
        tight_centre + 0.02 * rng.normal(size=(200, 32)),
        tight_centre + 0.3 * rng.normal(size=(30, 32)),
    ]
    others = [
        loose_centre + 0.2 * rng.normal(size=(120, 32)),
        [duplicate] * 90,
        [2 * duplicate],
        rng.normal(size=(150, 32)),
    ]
    vectors = rng.permutation(np.vstack([*clusters, *others]))
    adjacency = brute_force_adjacency(vectors)
    component_ids = reference_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    index = CellIndexConfig(cell_size=32, block_rows=block_rows)
    actual = collect_sorted(
        group_similar_embeddings(
            table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors)), index=index
        )
    )
    assert actual == [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def test_invalid_vectors_have_no_links_and_duplicate_rows_are_counted(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (22, [-1, -1]),
        (None, [1, 1]),
    ]
    higher_dim_rows = [(23, [1, 1, 0]), (24, [1, 1, 0.1]), (25, [1] * 5000)]
    df = with_conflicting_columns(
        table(
            spark,
            EMBEDDINGS_SCHEMA,
            [*enumerate(invalid_vectors), *valid_rows, *higher_dim_rows],
        ),
        "vector",
        "n_links",
    )
    assert collect_sorted(group_similar_embeddings(df)) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False), (22, 0, 22, True)],
        *[(23, 1, 23, True), (24, 1, 23, False), (25, 0, 25, True)],
    ]
    deduplicated_df = drop_similar_embeddings(df)
    assert deduplicated_df.columns == df.columns and deduplicated_df.count() == 17


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_valid_vectors_has_no_links(spark, rows):
    assert collect_sorted(
        group_similar_embeddings(table(spark, EMBEDDINGS_SCHEMA, rows))
    ) == [(1, 0, 1, True)] * len(rows)
