"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from heliofleet.llm.batches import (
    sizes_to_offsets,
    apply_text_udf,
    get_bytes_and_offsets,
    broadcast_model,
    to_struct_array,
    iter_text_chunks,
    sanitize_text,
    with_struct_fields,
)
from heliofleet.llm.words import normalize_texts

UNDETERMINED = "und"

# Small enough that a chunk's n-grams stay in the CPU cache while each language is scored.
_CHUNK_BYTES = 2**17
_BLOCK_CHARS = 2 * _CHUNK_BYTES
_SPACE = ord(" ")
# A few rare words can skew a short text's likelihood, so misfit is reduced by this value / sqrt(character count).
_CHANCE_MISFIT = 5.0
_PREDICTION_SCHEMA = "lang_pred string, score double, misfit double"


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of lengths 1 to ``max_order`` into ``2 ** bits`` buckets."""

    max_order: int = 4
    bits: int = 17

    def sparse_blocks(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per block, the bucket of every n-gram and the offsets that delimit each text's n-grams.

        A chunk of texts fits in one block; a very long text spans several. Case is ignored, and digits and punctuation
        are treated as spaces.
        """
        padded = pc.binary_join_element_wise(
            " " * self.max_order, normalize_texts(texts), " ", ""
        )
        data = (
            get_bytes_and_offsets(padded)[0]
            .tobytes()
            .translate(bytes.maketrans(b"0123456789", b" " * 10))
        )
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        is_ngram_end = (code_points[1:] != _SPACE) | (code_points[:-1] != _SPACE)
        text_offsets = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
        for start in range(0, len(is_ngram_end), _BLOCK_CHARS):
            ends = (
                start + 1 + np.flatnonzero(is_ngram_end[start : start + _BLOCK_CHARS])
            )
            buckets = np.empty((len(ends), self.max_order), np.intp)
            hashes = np.zeros(len(ends), np.uint32)
            for lag in range(self.max_order):
                hashes = (
                    hashes ^ (hashes >> 15) ^ code_points[ends - lag]
                ) * np.uint32(0x9E3779B1)
                buckets[:, lag] = hashes >> (32 - self.bits)
            yield buckets.ravel(), np.searchsorted(ends, text_offsets) * self.max_order


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: sorted ``languages``, each with a log prior and a row of per-bucket log probabilities.

    ``typical_fits`` holds each language's expected mean log probability per n-gram on unseen text in that language.
    """

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    typical_fits: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language, its posterior probability, and its misfit.

        Misfit is how far the mean log probability falls below ``typical_fits``, less a tolerance for short texts.
        """
        lang_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        misfit = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            log_probs = np.zeros((has_letter.sum(), len(self.languages)))
            n_ngrams = np.zeros(has_letter.sum())
            for buckets, offsets in self.hasher.sparse_blocks(texts.filter(has_letter)):
                rows = np.flatnonzero(np.diff(offsets))
                n_ngrams += np.diff(offsets)
                for column, weights in enumerate(self.log_probabilities):
                    log_probs[rows, column] += np.add.reduceat(
                        weights.take(buckets), offsets[rows]
                    )
            # Each character is counted once per n-gram order, so rescale to avoid overconfident posteriors.
            log_joint = log_probs / self.hasher.max_order + self.log_priors
            lang_idx[has_letter] = log_joint.argmax(axis=1)
            score[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            mean_log_probs = (
                log_probs[np.arange(len(log_probs)), lang_idx[has_letter]] / n_ngrams
            )
            tolerance = _CHANCE_MISFIT / np.sqrt(n_ngrams / self.hasher.max_order)
            misfit[has_letter] = (
                self.typical_fits[lang_idx[has_letter]] - mean_log_probs - tolerance
            )
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(lang_idx),
            score=score,
            misfit=misfit,
        )


def train_language_model(
    documents: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.01,
    max_languages: int = 256,
) -> LanguageModel:
    """Train on the full ``text`` of every row with a ``lang``, pre-aggregating n-gram counts before the shuffle.

    Rows with no language or no letters contribute nothing, and rows are not deduplicated. With no usable training
    data, the model has no languages.

    Args:
        smoothing: Fraction of each language's probability mass spread uniformly over the buckets. Unlike a fixed
            pseudo-count, this does not favour the languages with the least text for unseen n-grams.
        max_languages: Limits model size (half a megabyte per language by default). Exceeding it raises ``ValueError``.
    """
    n_buckets = 2**hasher.bits
    labelled = documents.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    ).filter("lang IS NOT NULL")
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"The documents name more than {max_languages} languages; clean lang or raise max_languages."
        )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(n_buckets, np.int64))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for rows in iter_text_chunks(texts, _CHUNK_BYTES):
                    for buckets, _ in hasher.sparse_blocks(texts[rows]):
                        np.add.at(totals[language.as_py()], buckets, 1)
        for language, counts in totals.items():
            nonzero = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "n": counts[nonzero],
                }
            )

    counts = (
        labelled.mapInArrow(count_ngrams, "lang string, bucket int, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = counts["lang"].unique().sort()
    matrix = np.zeros((len(languages), n_buckets), np.float32)
    matrix[
        pc.index_in(counts["lang"], languages).to_numpy(), counts["bucket"].to_numpy()
    ] = counts["n"].to_numpy()
    typical_fits = np.array([_leave_one_out_log_prob(row, smoothing) for row in matrix])
    matrix *= (1 - smoothing) / matrix.sum(axis=1, keepdims=True)
    names = tuple(languages.to_pylist())
    sizes = np.array([doc_counts[name] for name in names], float)
    return LanguageModel(
        hasher,
        names,
        np.log(sizes / sizes.sum()),
        np.log(matrix + smoothing / n_buckets),
        typical_fits,
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, using only its full ``text``. Does not shuffle.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no languages. Ties
    go to the language that sorts first. Existing columns with these two names are replaced; all others are preserved.
    """
    return with_struct_fields(
        documents, _build_prediction_column(documents, model), "lang_pred", "score"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Iterable[str] | None = None,
    max_misfit: float = 2.0,
) -> DataFrame:
    """Return the rows classified as one of ``languages`` (default: all in the model) with at least ``min_score``.

    Rows are not modified. If the model has no languages, only texts that are null or have no letters are dropped.

    Args:
        max_misfit: How far a text's mean log probability per n-gram may fall below its language's expected value,
            beyond a tolerance for short texts. The score only compares the model's languages with each other, so this
            threshold is what rejects gibberish and unknown languages.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    prediction = _build_prediction_column(documents, model)
    allowed_languages = list(model.languages if languages is None else languages)
    meets_thresholds = (prediction["score"] >= min_score) & (
        prediction["misfit"] <= max_misfit
    )
    return documents.filter(
        prediction["lang_pred"].isin(allowed_languages) & meets_thresholds
    )


def _leave_one_out_log_prob(counts: np.ndarray, smoothing: float) -> float:
    """Estimate a language's mean n-gram log probability on unseen text, using leave-one-out counts."""
    nonzero_counts = counts[counts > 0].astype(float)
    probs = (nonzero_counts - 1) / max(1, nonzero_counts.sum() - 1)
    return np.average(
        np.log((1 - smoothing) * probs + smoothing / len(counts)),
        weights=nonzero_counts,
    )


def _build_prediction_column(documents: DataFrame, model: LanguageModel) -> Column:
    model_bc = broadcast_model(documents.sparkSession, model)
    return apply_text_udf(
        lambda texts: model_bc.value.predict(texts),
        "text",
        _PREDICTION_SCHEMA,
        _CHUNK_BYTES,
    )
