"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, using TF-IDF cosine similarity.

Abuse is typically a few words in a long text, so neighbours over the full vocabulary only share a topic. The vectors
are therefore limited to terms that the labels associate with toxicity (feature selection; Yang and Pedersen, 1997).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, collect_list, sort_array, struct, xxhash64

from heliofleet.functions.columns import alias_exprs
from heliofleet.llm.batches import (
    mix64,
    sizes_to_offsets,
    apply_text_udf,
    iter_row_chunks,
    broadcast_model,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from heliofleet.llm.blockmax import BlockMaxIndex, SparseRows
from heliofleet.llm.near_duplicates import group_near_duplicates
from heliofleet.llm.words import count_pairs, normalize_texts, split_words
from heliofleet.scaling.checkpoints import checkpoint

# Word prefixes are also terms, so an unseen inflection still matches other forms of the same word.
STEM_LENGTHS = (4, 5, 6, 7)
TERMS_PER_EXAMPLE = 3
# Every vector includes a constant term weighted like one rare word. It makes all non-toxic texts similar, and lets
# cosine similarity distinguish a single occurrence of a word from many.
BACKGROUND_WEIGHT = 6.0
CALIBRATION_FOLDS = 5
EVIDENCE_EXAMPLES = 3

_CHUNK_BYTES = 3 * 2**20
_PREDICTION_SCHEMA = "score double, evidence array<struct<doc_id: bigint, similarity: double, toxic_share: double>>"
# Terms are selected once per held-out fold for calibration, then once more with no examples held out.
_HOLDOUT_FOLDS = range(CALIBRATION_FOLDS + 1)
# (toxic, total) counts of examples containing a term: raw, then weighted so each near-duplicate group counts once.
_COUNT_COLUMNS = (("n_toxic", "n"), ("toxic_weight", "weight"))


@dataclass(frozen=True)
class Examples:
    """Term counts of labelled documents, sorted by id. Near duplicates share a fold and a total weight of 1."""

    doc_ids: np.ndarray
    toxic: np.ndarray
    weights: np.ndarray
    folds: np.ndarray
    counts: SparseRows

    def take(self, indices: np.ndarray) -> "Examples":
        """Return the examples at the given indices."""
        columns = (self.doc_ids, self.toxic, self.weights, self.folds)
        return Examples(
            *(column[indices] for column in columns), self.counts.take(indices)
        )


@dataclass(frozen=True)
class TermStatistics:
    """Statistics for each candidate term across all documents, labelled or not.

    Attributes:
        idf: The inverse document frequency.
        burstiness: The geometric mean of the term's frequency in documents containing it, shrunk towards 1 if rare.
    """

    idf: np.ndarray
    burstiness: np.ndarray


class ExampleIndex:
    """A nearest-neighbour index of examples. Identical vectors share one entry with their count and toxic fraction."""

    def __init__(self, examples: Examples, idf: np.ndarray, neighbours: int) -> None:
        self.idf = idf
        self.neighbours = neighbours
        self.base_rate = _base_rate(examples.toxic, examples.weights)
        vectors, inverse = self.vectors(examples.counts).distinct()
        self.index = BlockMaxIndex(vectors, len(self.idf) + 1)
        # A trailing zero-count sentinel handles index -1, which marks a missing neighbour.
        self.copies = np.bincount(inverse, minlength=vectors.n_rows + 1)
        toxic_weight = np.bincount(inverse, examples.weights * examples.toxic)
        self.toxic_share = np.append(
            toxic_weight / np.bincount(inverse, examples.weights), 0
        )
        self.doc_ids = examples.doc_ids[np.unique(inverse, return_index=True)[1]]

    def vectors(self, counts: SparseRows) -> SparseRows:
        """Build L2-normalized ``(1 + ln tf) * idf`` vectors, with the constant term last."""
        is_selected = self.idf[counts.terms] > 0
        weights = (1 + np.log(counts.values[is_selected])) * self.idf[
            counts.terms[is_selected]
        ]
        rows = np.concatenate([counts.rows[is_selected], np.arange(counts.n_rows)])
        terms = np.concatenate(
            [counts.terms[is_selected], np.full(counts.n_rows, len(self.idf))]
        )
        weights = np.concatenate([weights, np.full(counts.n_rows, BACKGROUND_WEIGHT)])
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
        order = np.argsort(rows, kind="stable")
        return SparseRows(counts.n_rows, rows[order], terms[order], weights[order])

    def vote(self, counts: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log odds of each text's weighted vote, its neighbour indices, and their cosine similarities."""
        queries, inverse = self.vectors(counts).distinct()
        indices, similarities = self.index.search(queries, self.neighbours)
        vote_counts = np.diff(
            np.minimum(self.copies[indices].cumsum(axis=1), self.neighbours),
            axis=1,
            prepend=0,
        )
        weights = vote_counts * similarities**3
        # The base rate acts as a weak prior, which dominates when all neighbours are distant.
        toxic_weight = (weights * self.toxic_share[indices]).sum(
            axis=1
        ) + 0.02 * self.base_rate
        rate = np.clip(toxic_weight / (weights.sum(axis=1) + 0.02), 1e-3, 1 - 1e-3)
        return (
            np.log(rate / (1 - rate))[inverse],
            indices[inverse],
            similarities[inverse],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The selected terms, the example index, and the calibration slope and intercept mapping votes to probabilities."""

    terms: pa.Array
    voters: ExampleIndex
    calibration: np.ndarray

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the toxicity score and nearest examples for each text."""
        log_odds, indices, similarities = self.voters.vote(
            count_terms(texts, self.terms)
        )
        is_evidence = (indices >= 0) & (np.arange(indices.shape[1]) < EVIDENCE_EXAMPLES)
        evidence = to_struct_array(
            doc_id=self.voters.doc_ids[indices[is_evidence]],
            similarity=similarities[is_evidence],
            toxic_share=self.voters.toxic_share[indices[is_evidence]],
        )
        return to_struct_array(
            score=_sigmoid(self.calibration[0] * log_odds + self.calibration[1]),
            evidence=pa.ListArray.from_arrays(
                sizes_to_offsets(is_evidence.sum(axis=1)), evidence
            ),
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train on the documents in ``labels`` (``doc_id``, ``toxic`` 0 or 1), with IDF weights from all documents.

    Labels with a null id or value are ignored. Identical texts are deduplicated, and conflicting labels resolve to
    toxic. Near duplicates with the same label all vote, but count as one example in term selection and calibration.
    The number of terms is not limited. Scores are calibrated on out-of-fold votes, with each example held out together
    with its near duplicates. Without examples, all scores are near 0.

    Args:
        neighbours: The number of nearest examples that vote.
        max_examples: The maximum number of labelled documents to train on, sampled by a hash of the id. Their texts
            bound the amount of data collected and broadcast.
    """
    sample, thresholds = _assign_example_weights(
        checkpoint(_select_labelled_texts(documents, labels, max_examples))
    )
    terms, fold_counts = _find_candidate_terms(sample, thresholds)
    term_stats = compute_term_statistics(documents, terms, sample.filter("weight < 1"))
    is_selected = _select_discriminative_terms(
        sample,
        terms,
        _compute_term_strengths(fold_counts, term_stats.burstiness, thresholds),
    )
    is_used = is_selected.any(axis=0)
    terms = terms.filter(is_used)
    idf = term_stats.idf[is_used] * is_selected[:, is_used]
    examples = _collect_examples(sample, terms)
    held_out_log_odds = np.zeros(len(examples.toxic))
    for holdout_fold in np.unique(examples.folds):
        held_out = examples.folds == holdout_fold
        train_index = ExampleIndex(
            examples.take(np.flatnonzero(~held_out)), idf[holdout_fold], neighbours
        )
        held_out_log_odds[held_out] = train_index.vote(
            examples.counts.take(np.flatnonzero(held_out))
        )[0]
    calibration = _calibrate(held_out_log_odds, examples.toxic, examples.weights)
    return ToxicityModel(
        terms, ExampleIndex(examples, idf[-1], neighbours), calibration
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``evidence``, without a shuffle.

    The evidence lists the nearest examples: id, cosine similarity, and the toxic fraction of examples with that vector.
    Ties are broken by lowest id. Null and empty texts score the same as any text with no selected terms. Existing
    ``score`` and ``evidence`` columns are replaced; all other columns and all rows are preserved.
    """
    return with_struct_fields(
        documents, _build_prediction_column(documents, model), "score", "evidence"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.filter(
        _build_prediction_column(documents, model)["score"] < threshold
    )


def count_terms(texts: pa.Array, terms: pa.Array) -> SparseRows:
    """Count the occurrences of each of ``terms`` in each text."""
    words = split_words(normalize_texts(texts))
    ids_by_form = (
        pc.index_in(_expand_with_stems(words.distinct), terms).fill_null(-1).to_numpy()
    )
    ids_by_form = ids_by_form.reshape(len(STEM_LENGTHS) + 1, len(words.distinct))
    has_match = (ids_by_form >= 0).any(axis=0)[words.codes]
    term_ids = ids_by_form[:, words.codes[has_match]]
    rows = np.broadcast_to(words.rows[has_match], term_ids.shape)
    return SparseRows(
        len(texts), *count_pairs(rows[term_ids >= 0], term_ids[term_ids >= 0])
    )


def compute_term_statistics(
    documents: DataFrame, terms: pa.Array, duplicates: DataFrame | None = None
) -> TermStatistics:
    """Compute IDF and burstiness of ``terms`` over all full texts. Each task pre-aggregates to one row per term.

    Args:
        duplicates: The ``text`` of documents to down-weight in the burstiness, each with its ``weight`` below 1.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last term holds the total document count.
        sums = np.zeros((3, len(terms) + 1))
        for chunk in iter_row_chunks(batches, "text", _CHUNK_BYTES):
            counts = count_terms(chunk["text"], terms)
            n, weights = (
                chunk[name].to_numpy()[counts.rows] for name in ("n", "weight")
            )
            for total, values in zip(
                sums, (n, weights, weights * np.log(counts.values))
            ):
                total += np.bincount(counts.terms, values, len(total))
            sums[0, -1] += chunk["n"].to_numpy().sum()
        nonzero = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero, *sums[:, nonzero]], ["term", "n", "weight", "log_mentions"]
        )

    texts = documents.select(
        sanitize_text("text").alias("text"), *alias_exprs(n="1D", weight="1D")
    )
    if duplicates is not None:
        texts = texts.union(
            duplicates.select(
                sanitize_text("text"), *alias_exprs(n="0D", weight="weight - 1D")
            )
        )
    partial_sums = texts.mapInArrow(
        aggregate_partition, "term bigint, n double, weight double, log_mentions double"
    )
    aggregated = (
        partial_sums.groupBy("term").sum("n", "weight", "log_mentions").toArrow()
    )
    totals = np.zeros((len(terms) + 1, 3))
    totals[aggregated["term"].to_numpy()] = np.column_stack(aggregated.columns[1:])
    doc_freq, weight, log_tf_sum = totals[:-1].T
    # Round so that ties between terms do not depend on summation order.
    return TermStatistics(
        1 + np.log((1 + totals[-1, 0]) / (1 + doc_freq)),
        np.exp(log_tf_sum / (weight + 2)).round(6),
    )


def _build_prediction_column(documents: DataFrame, model: ToxicityModel) -> Column:
    model_broadcast = broadcast_model(documents.sparkSession, model)
    return apply_text_udf(
        lambda texts: model_broadcast.value.judge(texts),
        "text",
        _PREDICTION_SCHEMA,
        _CHUNK_BYTES,
    )


def _expand_with_stems(words: pa.Array) -> pa.Array:
    """Concatenate the words with their stems of each length, using null where a word is too short."""
    lengths, forms = pc.utf8_length(words), [words]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return pa.concat_arrays(forms)


def _select_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(*alias_exprs(toxic="max(CAST(toxic AS INT)) > 0"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(sanitize_text("text").alias("text"))
        .agg(*alias_exprs(doc_id="CAST(min(doc_id) AS BIGINT)", toxic="max(toxic)"))
    )


def _assign_example_weights(texts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return the examples with ``key``, ``weight`` and ``fold``, and the toxic-fraction thresholds for term selection.

    There is one threshold per combination of ``_HOLDOUT_FOLDS`` and ``_COUNT_COLUMNS``, set a quarter of the way from
    the base rate to 1.
    """
    keyed = texts.withColumn("key", xxhash64("text"))
    components = group_near_duplicates(
        keyed.selectExpr("key AS doc_id", "text")
    ).withColumnRenamed("doc_id", "key")
    table = (
        keyed.drop("text")
        .join(components, "key")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("key", "ascending")])
    )
    groups = (
        table["component_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    toxic = table["toxic"].to_numpy()
    folds = groups % CALIBRATION_FOLDS
    group_label_keys = 2 * groups + toxic
    weights = 1 / np.bincount(group_label_keys)[group_label_keys]
    base_rates = np.array(
        [
            [_base_rate(toxic, (folds != fold) * weight) for weight in (1, weights)]
            for fold in _HOLDOUT_FOLDS
        ]
    )
    assignments = texts.sparkSession.createDataFrame(
        pa.table({"key": table["key"], "weight": weights, "fold": folds})
    )
    return keyed.join(broadcast(assignments), "key"), base_rates + (1 - base_rates) / 4


def _base_rate(toxic: np.ndarray, weights: np.ndarray) -> float:
    return weights[toxic].sum() / max(1, weights.sum())


def _find_candidate_terms(
    sample: DataFrame, thresholds: np.ndarray
) -> tuple[pa.Array, pa.ListArray]:
    """Return the sorted candidate terms and, per term and fold, the counts and a hash of the examples containing it.

    A term's confidence bound is below its observed toxic fraction, so filtering on that fraction loses no candidates.
    """
    count_columns = [name for pair in _COUNT_COLUMNS for name in pair]

    def count_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches, "text", _CHUNK_BYTES):
            words = split_words(normalize_texts(chunk["text"]))
            forms = _expand_with_stems(words.distinct).dictionary_encode()
            ids_by_form = (
                forms.indices.fill_null(-1)
                .to_numpy()
                .reshape(len(STEM_LENGTHS) + 1, len(words.distinct))
            )
            term_ids = ids_by_form[:, words.codes]
            rows, codes, _ = count_pairs(
                np.broadcast_to(words.rows, term_ids.shape)[term_ids >= 0],
                term_ids[term_ids >= 0],
            )
            toxic, weights, folds, keys = (
                chunk[name].to_numpy(zero_copy_only=False)[rows]
                for name in ("toxic", "weight", "fold", "key")
            )
            term_fold_keys, inverse = np.unique(
                codes * CALIBRATION_FOLDS + folds, return_inverse=True
            )
            signatures = np.zeros(len(term_fold_keys), np.int64)
            np.bitwise_xor.at(signatures, inverse, keys)
            counts = [
                np.bincount(inverse, values).astype(float)
                for values in (toxic, None, weights * toxic, weights)
            ]
            codes, folds = np.divmod(term_fold_keys, CALIBRATION_FOLDS)
            columns = [forms.dictionary.take(codes), folds, signatures, *counts]
            yield pa.record_batch(columns, ["term", "fold", "holders", *count_columns])

    schema = "term string, fold bigint, holders bigint, " + ", ".join(
        f"{name} double" for name in count_columns
    )
    aggregations = alias_exprs(
        holders="bit_xor(holders)", **{name: f"sum({name})" for name in count_columns}
    )
    exceeds_threshold = " OR ".join(
        f"{toxic} > {threshold}D * {n} OR exists(tallies, part -> {toxic} - part.{toxic} > {threshold}D * ({n} - part.{n}))"
        for (toxic, n), threshold in zip(_COUNT_COLUMNS, thresholds.min(axis=0))
    )
    candidates = (
        sample.mapInArrow(count_examples, schema)
        .groupBy("term", "fold")
        .agg(*aggregations)
        .groupBy("term")
        .agg(
            *aggregations,
            collect_list(struct("fold", "holders", *count_columns)).alias("tallies"),
        )
        .filter(exceeds_threshold)
        .select("term", sort_array("tallies").alias("tallies"))
        .toArrow()
        .sort_by("term")
    )
    return candidates["term"].combine_chunks(), candidates["tallies"].combine_chunks()


def _wilson_lower_bound(
    n_toxic: np.ndarray, n: np.ndarray, z: float = 2.5
) -> np.ndarray:
    """Return the Wilson lower confidence bound for the toxic fraction of the ``n`` examples containing a term."""
    return (
        n_toxic + z * z / 2 - z * (n_toxic * (n - n_toxic) / n + z * z / 4) ** 0.5
    ) / (n + z * z)


def _compute_term_strengths(
    fold_counts: pa.ListArray, burstiness: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Compute each term's strength of association with toxicity, for each of ``_HOLDOUT_FOLDS``.

    The strength is above 1 if the term exceeds the threshold with near duplicates counted once, below 1 if it does so
    only on raw counts, and 0 otherwise. Among terms that occur in exactly the same examples, such as a word and its
    stem, only the one with the highest burstiness is kept (the first on ties).

    Words that set the tone of a text recur in it, while incidental words do not (Church and Gale, 1995). Each example
    is therefore weighted by the term's ``burstiness``, so bursty terms need fewer labels.
    """
    n_terms = len(burstiness)
    burstiness_order = np.argsort(-burstiness, kind="stable")
    flat_counts = pa.RecordBatch.from_struct_array(fold_counts.flatten()).append_column(
        "term", pc.list_parent_indices(fold_counts)
    )
    strengths = np.zeros((len(_HOLDOUT_FOLDS), n_terms))
    for holdout_fold in _HOLDOUT_FOLDS:
        train_counts = flat_counts.filter(
            pc.not_equal(flat_counts["fold"], holdout_fold)
        )
        terms, signatures = train_counts["term"].to_numpy(), np.zeros(n_terms, np.int64)
        np.bitwise_xor.at(signatures, terms, train_counts["holders"].to_numpy())
        unique_ids = burstiness_order[
            np.unique(signatures[burstiness_order], return_index=True)[1]
        ]
        unique_ids = unique_ids[signatures[unique_ids] != 0]
        for rank, (columns, threshold) in enumerate(
            zip(_COUNT_COLUMNS, thresholds[holdout_fold])
        ):
            n_toxic, n = (
                np.bincount(terms, train_counts[name].to_numpy(), n_terms)[unique_ids]
                for name in columns
            )
            lower_bound = _wilson_lower_bound(
                burstiness[unique_ids] * n_toxic,
                burstiness[unique_ids] * np.maximum(n, n_toxic),
            ).round(9)
            strengths[holdout_fold, unique_ids[lower_bound > threshold]] = (
                rank + lower_bound[lower_bound > threshold]
            )
    return strengths


def _select_discriminative_terms(
    sample: DataFrame, terms: pa.Array, strengths: np.ndarray
) -> np.ndarray:
    """Return a mask of the selected terms for each of ``_HOLDOUT_FOLDS``.

    A term must be significantly associated with toxicity and rank among the strongest terms of a toxic example. The
    second condition avoids selecting every harmless word of a long passage shared by toxic texts. Terms supported only
    by near duplicates are selected only for examples that would otherwise have none.
    """
    significant_ids = np.flatnonzero(strengths.any(axis=0))
    terms_broadcast = broadcast_model(
        sample.sparkSession,
        (terms.take(significant_ids), strengths[:, significant_ids]),
    )

    def select_top_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        significant_terms, significant_strengths = terms_broadcast.value
        for chunk in iter_row_chunks(batches, "text", _CHUNK_BYTES):
            counts = count_terms(chunk["text"], significant_terms)
            folds = chunk["fold"].to_numpy()
            for holdout_fold, strength in enumerate(significant_strengths):
                is_eligible = (strength[counts.terms] > 0) & (
                    folds[counts.rows] != holdout_fold
                )
                rows = counts.rows[is_eligible]
                codes = counts.terms[is_eligible]
                codes = codes[np.lexsort((-strength[codes], rows))]
                row_starts = np.searchsorted(rows, rows)
                is_independent = strength[codes] > 1
                is_top = (np.arange(len(rows)) - row_starts < TERMS_PER_EXAMPLE) & (
                    is_independent == is_independent[row_starts]
                )
                top_codes = np.unique(codes[is_top])
                yield pa.record_batch(
                    {
                        "left_out": np.full(len(top_codes), holdout_fold),
                        "term": top_codes,
                    }
                )

    top_terms = (
        sample.filter("toxic")
        .mapInArrow(select_top_terms, "left_out bigint, term bigint")
        .distinct()
        .toArrow()
    )
    is_selected = np.zeros(strengths.shape, bool)
    is_selected[
        top_terms["left_out"].to_numpy(), significant_ids[top_terms["term"].to_numpy()]
    ] = True
    return is_selected


def _collect_examples(sample: DataFrame, terms: pa.Array) -> Examples:
    def build_term_counts(texts: pa.Array) -> pa.ListArray:
        counts = count_terms(texts, terms)
        pairs = to_struct_array(
            term=counts.terms.astype(np.int32), n=counts.values.astype(np.int32)
        )
        return pa.ListArray.from_arrays(sizes_to_offsets(counts.sizes()), pairs)

    term_counts = apply_text_udf(
        build_term_counts, "text", "array<struct<term: int, n: int>>", _CHUNK_BYTES
    )
    table = sample.select(
        "doc_id", "toxic", "weight", "fold", "key", term_counts.alias("entries")
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("key", "ascending")])
    entries = table["entries"].combine_chunks()
    fields = [
        field.to_numpy().astype(np.int64) for field in entries.flatten().flatten()
    ]
    counts = SparseRows(
        len(entries), pc.list_parent_indices(entries).to_numpy(), *fields
    )
    return Examples(
        *(table[name].to_numpy() for name in ("doc_id", "toxic", "weight", "fold")),
        counts,
    )


def _calibrate(
    log_odds: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling, regularized towards the identity to avoid overfitting on few examples."""
    design = np.column_stack([log_odds, np.ones(len(log_odds))])
    prior = np.array([1.0, 0.0])
    l2_penalty = 5.0
    weighted = design.T * weights
    # The second derivative of the logistic loss is at most 1/4, so steps based on that bound never overshoot.
    step = np.linalg.inv(weighted @ design / 4 + l2_penalty * np.eye(2))
    params = prior
    for _ in range(1000):
        params = params - step @ (
            weighted @ (_sigmoid(design @ params) - toxic)
            + l2_penalty * (params - prior)
        )
    return params if params[0] > 0 else prior


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
