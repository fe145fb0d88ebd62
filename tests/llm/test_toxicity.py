"""Tests for nearest-neighbour toxicity classification. The abusive words are made up for the tests."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from heliofleet.llm import queries, toxicity
from heliofleet.llm.blockmax import BlockMaxIndex, SparseRows
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    mutate_words,
    generate_words,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["zorvish", "quuxer", "wyxtrop", "vrusty"]


def to_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(len(matrix), rows, terms, matrix[rows, terms])


def generate_normalized_rows(rng, n_rows, density):
    matrix = rng.integers(1, 3, (n_rows, 40)) * (rng.random((n_rows, 40)) < density)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


@pytest.mark.parametrize(
    ("n_vectors", "density"), [(0, 0.1), (3, 0.1), (900, 0.04), (300, 0.6)]
)
def test_block_max_search_matches_brute_force_including_ties(n_vectors, density):
    rng = np.random.default_rng(1)
    vectors = generate_normalized_rows(rng, n_vectors, density)
    query_vectors = generate_normalized_rows(rng, 60, density)
    neighbours, similarities = BlockMaxIndex(
        to_sparse_rows(vectors), 40, block_size=16
    ).search(to_sparse_rows(query_vectors), 7)
    for rows, scores, exact_scores in zip(
        neighbours, similarities, (query_vectors @ vectors.T).round(12)
    ):
        nearest = [
            row
            for row in np.argsort(-exact_scores, kind="stable")[:7]
            if exact_scores[row] > 0
        ]
        assert rows.tolist() == nearest + [-1] * (7 - len(nearest))
        assert scores[: len(nearest)] == pytest.approx(exact_scores[nearest])


def test_block_max_search_prunes_most_blocks(monkeypatch):
    rng = np.random.default_rng(2)
    index = BlockMaxIndex(
        to_sparse_rows(generate_normalized_rows(rng, 4000, 0.05)), 40, block_size=16
    )
    block_counts = []
    score_fn = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda query, blocks: block_counts.append(len(blocks))
        or score_fn(query, blocks),
    )
    index.search(to_sparse_rows(generate_normalized_rows(rng, 100, 0.05)), 5)
    assert sum(block_counts) < 0.15 * 100 * index.n_blocks


def test_held_out_precision_recall_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.document_toxicity(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").drop("evidence").toPandas()
    true_positives = (held_out.toxic & held_out.predicted).sum()
    assert (
        true_positives > 0.88 * held_out.toxic.sum()
        and true_positives > 0.88 * held_out.predicted.sum()
    )
    assert ((held_out.score - held_out.toxic) ** 2).mean() < 0.02
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    texts = [
        " ".join(generate_words(rng, 60) + rng.sample(INSULTS, 2) * (doc_id % 4 == 0))
        for doc_id in range(160)
    ]
    documents = [
        *enumerate(texts),
        (0, texts[0]),
        (200, None),
        (201, ""),
        (None, "unowned"),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(160)]
    labels += [(0, 0), (1, None), (None, 1), (200, 0), (999, 1)]
    return with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, documents), "toxic"
    ), with_conflicting_columns(table(spark, LABELS_SCHEMA, labels), "text")


def test_scores_edge_case_rows_and_returns_training_examples_as_evidence(
    spark, examples
):
    model = toxicity.train_toxicity_model(*examples)
    texts = [
        None,
        "",
        "calm words",
        "Zorvishly, QUUXER!",
        "Zorvishly, QUUXER!",
        "calm " * 400_000 + "vrusty wyxtrop",
    ]
    documents_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts)), "score", "evidence"
    )
    actual = (
        toxicity.score_toxicity(documents_df, model)
        .orderBy("doc_id")
        .select("score", "evidence")
        .collect()
    )
    assert actual[0] == actual[1] == actual[2] and actual[0].score < 0.05
    assert actual[3] == actual[4] and actual[3].score > 0.9 and actual[5].score > 0.9
    assert all(
        neighbour.doc_id % 4 == 0 and neighbour.toxic_share == 1
        for neighbour in actual[5].evidence
    )
    assert (
        actual[5].evidence[0].similarity == pytest.approx(1)
        and actual[0].evidence[0].doc_id == 1
    )
    assert collect_sorted(
        toxicity.drop_toxic(documents_df, model), "doc_id", "score"
    ) == [(0, "extra"), (1, "extra"), (2, "extra")]


def test_term_statistics_cover_every_row(spark):
    texts = ["quuxer " * 8, "Quuxer, quuxers!", "calm", None, ""]
    stats = toxicity.compute_term_statistics(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts)),
        pa.array(["absent", "calm", "quux*"]),
    )
    assert stats.idf == pytest.approx(1 + np.log([6 / 1, 6 / 2, 6 / 3]))
    assert stats.burstiness == pytest.approx([1, 1, (8 * 2) ** (1 / 4)])


def test_learns_bursty_term_but_not_incidental_term_from_two_examples(spark):
    rng = random.Random(3)
    repeated_insult = ["zorvish"] * 6
    suffixes = (
        [[*repeated_insult, "sturry"]] * 2
        + [["quuxer"]] * 10
        + [[]] * 108
        + [repeated_insult, ["sturry"]] * 10
    )
    documents_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        enumerate(" ".join(generate_words(rng, 60) + words) for words in suffixes),
    )
    model = toxicity.train_toxicity_model(
        documents_df,
        table(spark, LABELS_SCHEMA, [(n, int(n < 12)) for n in range(120)]),
    )
    non_toxic_df = toxicity.drop_toxic(documents_df.where("doc_id >= 120"), model)
    assert collect_sorted(non_toxic_df, "doc_id") == [
        (doc_id,) for doc_id in range(121, 140, 2)
    ]


def train_model(spark, toxic_texts, non_toxic_texts):
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts) + len(non_toxic_texts))
    ]
    documents_df = table(
        spark, DOCUMENTS_SCHEMA, enumerate(toxic_texts + non_toxic_texts)
    )
    return toxicity.train_toxicity_model(
        documents_df, table(spark, LABELS_SCHEMA, labels)
    )


def predict_toxic(model, texts):
    return (
        model.judge(pa.array(texts)).field("score").to_numpy()
        >= queries.TOXICITY_THRESHOLD
    )


def test_near_duplicate_training_examples_cause_no_false_negatives_or_positives(spark):
    rng = random.Random(4)
    passage = generate_words(rng, 4000)
    near_duplicates = [f"{mutate_words(rng, passage, 5)} zorvish" for _ in range(80)]
    toxic_texts = [
        " ".join([*generate_words(rng, 60), insult]) for insult in INSULTS * 10
    ]
    model = train_model(
        spark,
        near_duplicates + toxic_texts,
        [" ".join(generate_words(rng, 60)) for _ in range(120)],
    )
    assert predict_toxic(
        model, [f"calm words {insult}" for insult in INSULTS] + near_duplicates
    ).all()
    assert not predict_toxic(model, ["", "calm words", " ".join(passage)]).any()


def test_learns_all_terms_in_large_toxic_vocabulary(spark):
    rng = random.Random(5)
    insults = [
        "".join(letters) for letters in itertools.product("abcdefghijklmnopq", repeat=3)
    ][:4200]
    toxic_texts = [
        " ".join(words * 6)
        for _ in range(3)
        for words in itertools.batched(rng.sample(insults, 4200), 3)
    ]
    model = train_model(
        spark,
        toxic_texts,
        [" ".join(generate_words(rng, 8, "rstuvwxyz")) for _ in range(9000)],
    )
    assert model.terms.filter(model.voters.idf > 0).to_pylist() == insults


def test_learns_toxic_term_seen_only_in_near_duplicates(spark):
    rng = random.Random(6)
    passage = generate_words(rng, 400)
    near_duplicates = [mutate_words(rng, passage, 1) for _ in range(40)]
    unrelated_texts = [" ".join(generate_words(rng, 60)) for _ in range(80)]
    model = train_model(
        spark,
        [f"{text} quuxer" for text in near_duplicates[:20]],
        near_duplicates[20:] + unrelated_texts,
    )
    assert predict_toxic(model, ["calm quuxer", " ".join(passage), ""]).tolist() == [
        True,
        False,
        False,
    ]


def test_training_respects_max_examples(examples):
    assert (
        toxicity.train_toxicity_model(*examples, max_examples=50).voters.copies.sum()
        == 50
    )


def test_predicts_non_toxic_with_empty_training_set(spark):
    empty_df = table(spark, DOCUMENTS_SCHEMA, [])
    model = toxicity.train_toxicity_model(empty_df, table(spark, LABELS_SCHEMA, []))
    assert collect_sorted(toxicity.score_toxicity(empty_df, model)) == []
    prediction = toxicity.score_toxicity(
        table(spark, DOCUMENTS_SCHEMA, [(1, "quuxer")]), model
    ).first()
    assert prediction.score < 0.01 and prediction.evidence == []
