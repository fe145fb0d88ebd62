"""Tests for the corpus pipeline on synthetic documents. The abusive words are made up for the tests."""

import random

import pytest

import corpus_pipeline
from heliofleet.scaling.checkpoints import scratch_table
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    mutate_words,
    generate_words,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string"
CLEAN_IDS = [doc_id for doc_id in range(80) if doc_id % 4]


def write_corpus(spark, output_dir, documents, labels):
    with_conflicting_columns(
        table(spark, LABELLED_SCHEMA, documents), "score", "toxic"
    ).write.parquet(f"{output_dir}/documents.parquet")
    table(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    word_lists = [generate_words(rng, 200) for _ in range(81)]
    texts = [
        " ".join(words + ["quuxer", "zorvish"] * (doc_id % 4 == 0))
        for doc_id, words in enumerate(word_lists)
    ]
    documents = [(doc_id, text, "xa") for doc_id, text in enumerate(texts)]
    documents += [(90, None, "xa"), (91, "", None), (92, "12 34 ...", "xa")]
    documents += [
        (93, texts[1], "xa"),
        (94, mutate_words(rng, word_lists[2], 2), "xa"),
        documents[3],
    ]
    documents += [
        (95, mutate_words(rng, word_lists[5], 40), None),
        (96, " ".join(generate_words(rng, 50_000)), "xa"),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(80)]
    return write_corpus(spark, tmp_path_factory.mktemp("planted"), documents, labels)


def test_each_filter_drops_expected_rows_and_leaves_others_unchanged(
    spark, planted_dir
):
    documents_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    extra_ids_by_stage = [[3, *range(90, 97)], [3, *range(93, 97)], [95, 96]]
    for (_, stage), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        input_df, documents_df = documents_df, scratch_table(
            stage(spark, documents_df, planted_dir)
        )
        assert documents_df.schema == input_df.schema and set(
            documents_df.collect()
        ) <= set(input_df.collect())
        assert [
            doc_id for (doc_id,) in collect_sorted(documents_df, "doc_id")
        ] == sorted(CLEAN_IDS + extra_ids)


def test_pipeline_packs_only_documents_that_pass_filters(spark, planted_dir):
    packed_df = corpus_pipeline.run(spark, planted_dir)
    assert [
        doc_id for (doc_id,) in collect_sorted(packed_df.filter("piece = 0"), "doc_id")
    ] == [*CLEAN_IDS, 95, 96]
    assert packed_df.filter(
        "offset + length > 2048 OR length(ids) != 4 * length"
    ).isEmpty()


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert (
        collect_sorted(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
        )
        == []
    )
