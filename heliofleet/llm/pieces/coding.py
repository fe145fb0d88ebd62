"""Encode text columns to SentencePiece token ids and decode them back, without a shuffle."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from heliofleet.llm.batches import (
    to_binary_array,
    binary_to_matrix,
    sizes_to_offsets,
    apply_text_udf,
    get_bytes_and_offsets,
    slice_by_size,
    broadcast_model,
    to_struct_array,
    with_struct_fields,
)
from heliofleet.llm.pieces.viterbi import NO_PIECE, Segmenter
from heliofleet.llm.pieces.vocabulary import SPACE_MARK, UNKNOWN, Vocabulary
from heliofleet.llm.words import WordCache, Words

_CHUNK_BYTES = 2**21
_CACHE_BYTES = 2**25
_CHARS_PER_BATCH = 2**17
_IDS_PER_BATCH = 2**18
_PAIR_BITS = 20


def encode_texts(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text", into: str = "ids"
) -> DataFrame:
    """Add or replace the column ``into`` with the token ids of each full text, matching SentencePiece exactly.

    A null or empty text produces no ids. Control strings such as ``</s>`` are treated as ordinary text, and
    out-of-vocabulary characters use byte fallback. Ties between paths go to the one with the longest final piece. All
    rows and all other columns are preserved.
    """
    encoder = broadcast_model(df.sparkSession, Encoder(vocabulary))
    return df.withColumn(
        into,
        apply_text_udf(
            lambda texts: encoder.value.encode(texts),
            text_col,
            "array<int>",
            _CHUNK_BYTES,
        ),
    )


def encode_and_verify(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` as in :func:`encode_texts`, and a ``round_trip`` flag for whether they decode to the original text.

    Null texts are treated as empty. Encoding and decoding share one UDF, so the check needs no extra data transfer.
    """
    codec = broadcast_model(df.sparkSession, (Encoder(vocabulary), Decoder(vocabulary)))

    def check_round_trip(texts: pa.Array) -> pa.StructArray:
        encoder, decoder = codec.value
        ids = encoder.encode(texts)
        return to_struct_array(ids=ids, round_trip=pc.equal(decoder.decode(ids), texts))

    encoded = apply_text_udf(
        check_round_trip, text_col, "ids array<int>, round_trip boolean", _CHUNK_BYTES
    )
    return with_struct_fields(df, encoded, "ids", "round_trip")


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids", into: str = "text"
) -> DataFrame:
    """Add or replace the column ``into`` with the decoded text of each list of token ids, or null for a null list.

    This inverts :func:`encode_texts`, except that U+2581, SentencePiece's whitespace marker, decodes to a space.
    Control ids are skipped, null or out-of-range ids decode as the unknown token, and invalid UTF-8 becomes U+FFFD.
    """
    decoder = broadcast_model(df.sparkSession, Decoder(vocabulary))

    def decode(id_lists: pa.Array) -> pa.Array:
        batch_slices = slice_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
        )
        return pa.concat_arrays(
            [
                decoder.value.decode(id_lists[batch_slice])
                for batch_slice in batch_slices
            ]
        )

    return df.withColumn(into, arrow_udf(decode, "string")(ids_col))


class Encoder:
    """Splits texts into words and segments each distinct word once.

    Texts are split between any two characters that are never adjacent in a piece. This leaves the segmentation
    unchanged, and it splits scripts written without spaces as well as splitting at spaces and punctuation.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.segmenter = Segmenter(vocabulary)
        self.prefix = " " * vocabulary.dummy_prefix
        self.byte_ids = np.array(
            [vocabulary.pieces.index(f"<0x{byte:02X}>") for byte in range(256)],
            np.int32,
        )
        char_pairs = {
            piece[i : i + 2]
            for piece in self.segmenter.table.pieces
            for i in range(len(piece) - 1)
        }
        self.separates = np.ones(2**_PAIR_BITS, bool)
        self.separates[_hash_char_pairs(_to_code_points("".join(char_pairs)))[::2]] = (
            False
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        texts = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self.prefix),
        )
        code_points = _to_code_points(
            get_bytes_and_offsets(texts)[0].tobytes().decode().replace(" ", SPACE_MARK)
        )
        text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[1:-1] = self.separates[_hash_char_pairs(code_points)]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        dict_encoded = to_binary_array(code_points, word_offsets).dictionary_encode()
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(word_offsets, text_offsets))
        )
        return self._cache.encode(
            Words(
                len(texts),
                rows,
                dict_encoded.indices.to_numpy(),
                dict_encoded.dictionary,
            )
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words, _CACHE_BYTES)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy() // 4
        order = np.argsort(lengths, kind="stable")
        parts = []
        for length_bucket in np.split(
            order, np.flatnonzero(np.diff(lengths[order])) + 1
        ):
            batch_size = max(1, _CHARS_PER_BATCH // int(lengths[length_bucket[0]]))
            for start in range(0, len(length_bucket), batch_size):
                parts.append(
                    self._encode_matrix(
                        binary_to_matrix(
                            words.take(length_bucket[start:][:batch_size]), np.uint32
                        )
                    )
                )
        return pa.concat_arrays(parts).take(np.argsort(order))

    def _encode_matrix(self, words: np.ndarray) -> pa.ListArray:
        path = self.segmenter.segment(words)
        is_piece_end = path != NO_PIECE
        ids = self.segmenter.table.ids[path[is_piece_end]]
        last_code_points = words[is_piece_end]
        is_unknown = ids == NO_PIECE
        id_counts = np.where(
            is_unknown,
            np.searchsorted([0, 0x80, 0x800, 0x10000], last_code_points, "right"),
            1,
        )
        ids = np.repeat(ids, id_counts)
        fallback_bytes = (
            last_code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        )
        ids[ids == NO_PIECE] = self.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(id_counts)[sizes_to_offsets(is_piece_end.sum(axis=1))], ids
        )


class Decoder:
    """Decodes token ids by concatenating their byte representations."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.surfaces = pa.array(vocabulary.surfaces(), pa.binary())
        self.prefix = b" " * vocabulary.dummy_prefix
        self.unknown = vocabulary.kinds.index(UNKNOWN)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Return the decoded text of each list of token ids."""
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        parts = pa.ListArray.from_arrays(
            offsets, self.surfaces.take(ids), mask=id_lists.is_null()
        )
        texts = pc.binary_join(parts, b"").to_pylist()
        return pa.array(
            [
                text and text.removeprefix(self.prefix).decode(errors="replace")
                for text in texts
            ],
            "string",
        )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_char_pairs(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters. Collisions are harmless: they only leave two words unsplit."""
    return (code_points[:-1] * np.uint32(0x85EBCA6B) + code_points[1:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - _PAIR_BITS)
