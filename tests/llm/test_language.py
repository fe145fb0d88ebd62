"""Tests for language identification: held-out accuracy, parity with a reference naive Bayes, and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from heliofleet.llm import language, queries
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_words,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string"
ALPHABETS = {"el": "αβγδεζηθ", "xa": "abcdefgh", "xb": "efghijkl"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (0, " ".join(generate_words(rng, 300, alphabet)), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    invalid_rows = [
        (1, None, "xa"),
        (2, "mnop", None),
        (3, "123 ...", "digits"),
        (None, "", "empty"),
    ]
    return language.train_language_model(
        with_conflicting_columns(
            table(spark, LABELLED_SCHEMA, rows + invalid_rows), "bucket", "n"
        )
    )


def test_identifies_language_of_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    held_out = predictions_df.where("held_out").toPandas()
    assert len(held_out) > 300 and (held_out.lang == held_out.lang_pred).mean() > 0.98


@pytest.mark.parametrize("learned", [["en"], ["de", "en", "fr"]])
def test_filter_keeps_trained_languages_and_drops_gibberish_and_unseen_languages(
    spark, data_root, learned
):
    rng = random.Random(2)
    documents_df = queries.read_table(spark, str(data_root / "sf0.01"), "documents")
    known_lang_df = documents_df.where(documents_df.lang.isin(learned))
    model = language.train_language_model(known_lang_df.where("doc_id % 2 = 0"))
    # Generate synthetic gibberish.
    gibberish = [
        " ".join(generate_words(rng, 50, alphabet))
        for alphabet in ("abcdefghijklmnopqrstuvwxyz", "asdfjkl", "абвгдежз")
    ]
    assert (
        collect_sorted(
            language.filter_by_language(
                table(spark, DOCUMENTS_SCHEMA, enumerate(gibberish)), model
            )
        )
        == []
    )
    held_out_df = known_lang_df.where("doc_id % 2 = 1")
    unseen_lang_df = documents_df.where("lang = 'es' AND n_chars > 200")
    assert (
        language.filter_by_language(held_out_df, model).count()
        > 0.99 * held_out_df.count()
    )
    assert (
        language.filter_by_language(unseen_lang_df, model).count()
        < 0.05 * unseen_lang_df.count()
    )


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    texts = [
        None,
        "",
        " 12 ?! ",
        "ΑΒΓ δεζ",
        "ABC",
        "ABC",
        "abc dab " * 500 + "jkl lik " * 200_000,
    ]
    df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [*enumerate(texts), (None, "jill")]),
        "score",
        "lang_pred",
    )
    predictions_df = language.identify_language(df, model)
    assert model.languages == tuple(ALPHABETS) and predictions_df.columns == df.columns
    results = collect_sorted(predictions_df, "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in results] == [
        "xb",
        "und",
        "und",
        "und",
        "el",
        "xa",
        "xa",
        "xb",
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for _, lang, score in results
    )
    assert collect_sorted(
        language.filter_by_language(df, model, languages=["xa"]), "doc_id"
    ) == [(4,), (5,)]


def test_batch_predictions_match_per_text_dense_reference(model):
    texts = ["efg", "hi, e", "α e", "Zz"]
    for text, prediction in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        ((buckets, _),) = model.hasher.sparse_blocks(pa.array([text]))
        counts = np.bincount(buckets, minlength=2**model.hasher.bits)
        joint = np.exp(
            model.log_probabilities @ counts / model.hasher.max_order + model.log_priors
        )
        assert prediction["lang_pred"] == model.languages[joint.argmax()]
        assert prediction["score"] == pytest.approx(joint.max() / joint.sum(), abs=1e-4)
    assert np.exp(model.log_probabilities).sum(axis=1) == pytest.approx(1, abs=1e-4)


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    df = table(spark, LABELLED_SCHEMA, [(1, "same", "zz"), (2, "same", "aa")])
    predictions_df = language.identify_language(df, language.train_language_model(df))
    assert collect_sorted(predictions_df, "lang_pred", "score") == [("aa", 0.5)] * 2
    with pytest.raises(ValueError, match="more than 1 languages"):
        language.train_language_model(df, max_languages=1)


def test_empty_model_predicts_undetermined_and_only_drops_texts_without_letters(spark):
    empty_df = table(spark, LABELLED_SCHEMA, [])
    df = table(spark, DOCUMENTS_SCHEMA, [(1, "word"), (2, "42"), (3, None)])
    empty_model = language.train_language_model(empty_df)
    assert collect_sorted(language.identify_language(empty_df, empty_model)) == []
    assert (
        collect_sorted(
            language.identify_language(df, empty_model), "lang_pred", "score"
        )
        == [("und", 0)] * 3
    )
    assert collect_sorted(language.filter_by_language(df, empty_model)) == [(1, "word")]
