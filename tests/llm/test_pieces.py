"""Tests for SentencePiece encoding and decoding against the SentencePiece library."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from heliofleet.llm import queries
from heliofleet.llm.pieces import coding, vocabulary
from tests.helpers import collect_sorted
from tests.llm.corpus import DOCUMENTS_SCHEMA, table, with_conflicting_columns


@pytest.fixture(scope="module")
def model_file():
    return queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def pieces(model_file):
    return vocabulary.read_vocabulary(model_file)


@pytest.fixture(scope="module")
def encoder(pieces):
    return coding.Encoder(pieces)


def write_model(path, scores, model_kind, byte_fallback=True):
    """Write a synthetic SentencePiece model with the given piece scores and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_entry(piece, score, piece_type):
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    entries = [
        encode_entry(piece, score, vocabulary.NORMAL) for piece, score in scores.items()
    ]
    entries += [
        encode_entry(f"<0x{byte:02X}>", 0, vocabulary.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    options = encode_field(
        2, bytes([0x18, model_kind, 0x98, 0x02, byte_fallback])
    ) + encode_field(3, bytes([0x20, 0]))
    path.write_bytes(
        encode_entry("<unk>", 0, vocabulary.UNKNOWN) + b"".join(entries) + options
    )
    return str(path)


def test_sample_documents_match_library_ids_and_round_trip(spark, data_root, library):
    data_dir = str(data_root / "sf0.01")
    encoded_df = queries.document_piece_ids(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    actual = encoded_df.toArrow().to_pydict()
    assert (
        len(actual["ids"]) == 1000
        and all(actual["round_trip"])
        and actual["ids"] == library.encode(actual["text"])
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" \n▁aeinrst<>/日本🙂"), min_size=1))
def test_encoding_matches_library_for_arbitrary_text(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("model_kind", [vocabulary.UNIGRAM, vocabulary.BPE])
@pytest.mark.parametrize("seed", range(3))
def test_encoding_matches_library_with_tied_and_unordered_scores(
    tmp_path, model_kind, seed
):
    rng = random.Random(seed)
    tokens = [
        *"▁abc",
        *("".join(rng.choices("▁abcd", k=rng.randint(2, 4))) for _ in range(150)),
    ]
    path = write_model(
        tmp_path / "made_up.model",
        {token: -rng.randint(1, 12) for token in tokens},
        model_kind,
    )
    texts = [
        "".join(rng.choices(" aaabbcdé", k=rng.randint(0, 60))) for _ in range(300)
    ]
    actual = coding.Encoder(vocabulary.read_vocabulary(path)).encode(pa.array(texts))
    assert actual.to_pylist() == SentencePieceProcessor(model_file=path).encode(texts)


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="no byte fallback"):
        vocabulary.read_vocabulary(
            write_model(tmp_path / "lossy.model", {"a": -1}, vocabulary.BPE, False)
        )


def test_edge_case_texts_round_trip(spark, pieces, library):
    texts = [
        None,
        "",
        " ",
        "  two\t\n",
        "</s>",
        "</s>",
        "\x00\U0010ffff",
        "ab" * 5000,
        " " * 5000,
        "word " * 500_000,
    ]
    documents_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts)), "back"
    )
    actual = (
        coding.decode_ids(
            coding.encode_texts(documents_df, pieces), pieces, into="back"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    assert actual.column_names == documents_df.columns
    assert actual["ids"].to_pylist() == library.encode(actual["back"].to_pylist())
    assert actual["back"].to_pylist() == [text or "" for text in texts]
    assert (
        collect_sorted(
            coding.decode_ids(
                coding.encode_texts(table(spark, DOCUMENTS_SCHEMA, []), pieces), pieces
            )
        )
        == []
    )


def test_decodes_null_special_and_invalid_ids(spark, pieces, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("hi"), 2],
        [None, -1, 10**6],
        [library.piece_to_id("<0xFF>")],
    ]
    decoded_df = coding.decode_ids(
        table(spark, "n int, ids array<int>", enumerate(id_lists)), pieces
    )
    assert [text for _, text in collect_sorted(decoded_df, "n", "text")] == [
        None,
        "",
        "hi",
        "⁇  ⁇  ⁇ ",
        "�",
    ]
