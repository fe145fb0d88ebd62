"""Tests for SimHash fingerprints and similarity search against per-bit and all-pairs references."""

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from heliofleet.llm import simhash
from tests.helpers import collect_sorted, session_options
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    mutate_words,
    reference_components,
    generate_words,
    table,
    with_conflicting_columns,
)

FINGERPRINTS_SCHEMA = "doc_id bigint, fingerprint bigint"


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(words):
    bit_sums = [0] * 64
    for word, count in Counter(words).items():
        weight, word_hash = min(len(word), 12) * round(
            16 * (1 + math.log(count))
        ), xxhash.xxh3_64_intdigest(word.encode())
        bit_sums = [
            total + (weight if word_hash >> bit & 1 else -weight)
            for bit, total in enumerate(bit_sums)
        ]
    return to_signed_int64(
        sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)
    )


def test_fingerprints_match_reference(spark):
    long_text = " ".join(generate_words(random.Random(1), 3000) * 100 + ["last"] * 99)
    texts = {
        None: "",
        "": "",
        "?!": "",
        "tie, TWO": "tie two",
        "«Été» été x": "été été x",
        long_text: long_text,
    }
    documents_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, enumerate([*texts, *texts]))
    )
    actual = collect_sorted(
        documents_df.select("doc_id", simhash.simhash("text").alias("fingerprint"))
    )
    assert [value for _, value in actual] == [
        reference_fingerprint(normalized.split()) for normalized in texts.values()
    ] * 2


def test_hamming_distance_increases_with_edit_count():
    rng, mean_distances = random.Random(2), Counter()
    for _ in range(30):
        words = generate_words(rng, 400)
        fingerprints = simhash.fingerprints_of(
            pa.array([mutate_words(rng, words, n) for n in (0, 2, 100, 400)])
        ).to_pylist()
        mean_distances.update(
            {
                i: hamming_distance(fingerprints[0], fingerprints[i]) / 30
                for i in (1, 2, 3)
            }
        )
    assert (
        mean_distances[1]
        < 3
        < 10
        < mean_distances[2]
        < 20
        < 29
        < mean_distances[3]
        < 35
    )


@pytest.mark.parametrize(
    ("radius", "lead_blocks", "block_rows"), [(3, 2, 2048), (5, 1, 20), (0, 1, 20)]
)
def test_hamming_radius_search_matches_brute_force(
    spark, radius, lead_blocks, block_rows
):
    rng = random.Random(3)
    centres = [0] * 150 + [rng.getrandbits(64) for _ in range(30)] * 5
    fingerprints = [
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
        for centre in centres
    ]
    fingerprints_df = table(spark, FINGERPRINTS_SCHEMA, enumerate(fingerprints))
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        pairs = collect_sorted(
            simhash.find_similar_fingerprints(
                fingerprints_df, radius, lead_blocks, block_rows
            )
        )
        groups = collect_sorted(
            simhash.group_similar_fingerprints(
                fingerprints_df, radius, lead_blocks, block_rows
            ),
            "doc_id",
            "component_id",
        )
    distinct_pairs = combinations(sorted(set(fingerprints)), 2)
    assert pairs == [
        (a, b, hamming_distance(a, b))
        for a, b in distinct_pairs
        if hamming_distance(a, b) <= radius
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    ]
    assert dict(groups) == reference_components(range(300), edges)


def test_grouping_handles_nulls_duplicates_and_empty_input(spark):
    rows = [(None, 1), (1, None), (2, None), (3, 0), (3, 0), (4, 7), (5, -1)]
    groups_df = simhash.group_similar_fingerprints(
        with_conflicting_columns(
            table(spark, FINGERPRINTS_SCHEMA, rows), "cluster", "component_id"
        )
    )
    assert [
        row[1:]
        for row in collect_sorted(groups_df, "doc_id", "component_id", "cluster")
    ] == [(component, "extra") for component in (3, 1, 2, 3, 3, 3, 5)]
    assert (
        collect_sorted(
            simhash.group_similar_fingerprints(table(spark, FINGERPRINTS_SCHEMA, []))
        )
        == []
    )
