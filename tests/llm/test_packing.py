"""Tests for best-fit packing against direct tokenizer output and a linear-search packer."""

import math
import random
import zlib
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from heliofleet.llm import packing, queries
from heliofleet.llm.words import WordCache, split_words
from tests.helpers import collect_sorted
from tests.llm.corpus import DOCUMENTS_SCHEMA, table, with_conflicting_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  É́ ΟΔΟΣ İ 12",
    "a<|endoftext|>b   ́\x1c\x00 日本語🙂",
    "x" * 30_000,
]


def reference_chunks(documents, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(tokenizer_file))
    chunks = []
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(ids[start:][:capacity]),
                    ids[start:][:capacity].tobytes(),
                )
            )
    return chunks


def count_gapless_sequences(packed_df, capacity):
    sequences = [
        list(rows)
        for _, rows in groupby(
            collect_sorted(packed_df, "sequence_id", "offset", "length"), lambda r: r[0]
        )
    ]
    for chunks in sequences:
        ends = list(accumulate(length for _, _, length in chunks))
        assert [offset for _, offset, _ in chunks] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return len(sequences)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_bitset_bin_selection_matches_linear_search(lengths, max_open):
    packer, free_spaces = packing.BestFitPacker(20, max_open), []
    for length in lengths:
        space = min((space for space in free_spaces if space >= length), default=20)
        if space < 20 or (len(free_spaces) == max_open and length < 20):
            free_spaces.remove(space if space < 20 else min(free_spaces))
        free_spaces += [space - length] * (space > length)
        assert (
            packer.place(length)[1] == 20 - space
            and packer.n_open == len(free_spaces) <= max_open
        )


def test_sample_documents_are_chunked_correctly_and_packed_efficiently(
    spark, data_root
):
    data_dir = data_root / "sf0.01"
    documents = zip(
        *pq.read_table(data_dir / "documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in reference_chunks(documents, queries.PACKING_TOKENIZER, 2048)
    ]
    packed_df = queries.packed_pieces(spark, str(data_dir))
    assert collect_sorted(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert count_gapless_sequences(packed_df, 2048) <= 1.005 * math.ceil(
        sum(chunk[3] for chunk in expected) / 2048
    )


@pytest.mark.parametrize(
    "tokenizer_file", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"]
)
def test_edge_case_and_duplicate_rows_round_trip_through_packing(spark, tokenizer_file):
    documents = [
        (None, "unowned"),
        *enumerate(EDGE_CASE_TEXTS),
        (8, "a " * 63),
        (9, "a " * 64),
        (9, "a " * 64),
    ]
    documents_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, documents), "piece", "offset"
    )
    chunks_df = packing.tokenize_and_split(
        documents_df, queries.resolve_tokenizer_path(tokenizer_file), capacity=64
    )
    packed_df = packing.pack_pieces(
        chunks_df.selectExpr("*", "'extra' AS offset"), 3, capacity=64, max_open=4
    ).cache()
    expected = reference_chunks(documents, tokenizer_file, 64)
    count_gapless_sequences(packed_df, 64)
    unpacked = [
        (
            chunk.doc_id,
            chunk.piece,
            bytes(sequence.ids[4 * chunk.offset :][: 4 * chunk.length]),
        )
        for sequence in packing.assemble_sequences(packed_df).collect()
        for chunk in sequence.pieces
    ]
    packed_df.unpersist()
    assert sorted(unpacked, key=repr) == sorted(
        [(doc_id, index, ids) for doc_id, index, *_, ids in expected], key=repr
    )


def test_empty_input_produces_no_sequences(spark):
    packed_df = packing.pack_documents(
        table(spark, DOCUMENTS_SCHEMA, []),
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER),
    )
    assert collect_sorted(packing.assemble_sequences(packed_df)) == []


def test_word_cache_eviction_does_not_change_token_ids():
    rng = random.Random(1)
    cache = WordCache(
        lambda words: pa.array(map(list, words.to_pylist()), pa.list_(pa.int32())),
        max_bytes=2000,
    )
    for _ in range(30):
        text = " ".join(str(rng.randrange(500)) for _ in range(20))
        assert cache.encode(split_words(pa.array([text]))).to_pylist() == [
            list(text.replace(" ", "").encode())
        ]
        assert len(cache.words) < 120
