"""Pack tokenised documents into training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., *Fewer Truncations Improve Language Modeling*, 2024).
Token ids are stored as binary values of little-endian unsigned 32-bit integers; read them with ``numpy.frombuffer``.
"""

import math
import os
import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64
from tokenizers import Tokenizer

from heliofleet.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    iter_row_chunks,
    broadcast_model,
    to_struct_array,
    iter_text_chunks,
    sanitize_text,
    with_struct_fields,
)
from heliofleet.llm.words import WordCache, split_words

SEQUENCE_TOKENS = 2048

# Each shard ends with less than one sequence of avoidable padding, which is about 0.01% at this shard size.
SHARD_DOCUMENTS = 16_384

_CHUNK_BYTES = 5 * 2**20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class BestFitPacker:
    """An online best-fit bin packer with at most ``max_open`` open bins (Csirik and Johnson, 2001).

    Bit ``f`` of ``spaces`` is set while some open bin has exactly ``f`` tokens free, so finding the best fit takes one
    shift and one lowest-set-bit search. If a new bin would exceed ``max_open``, the fullest bin is closed first.
    """

    def __init__(self, capacity: int, max_open: int) -> None:
        self.capacity, self.max_open = capacity, max_open
        self.spaces = self.n_open = self.n_bins = 0
        self.bins_by_space: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece of ``length`` tokens to a bin, and return the bin id and the piece's offset in it."""
        if not 0 <= length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self.capacity}."
            )
        if fit_mask := self.spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self.n_open == self.max_open and length < self.capacity:
                self._take(_lowest_set_bit(self.spaces))
            free_space, bin_id = self.capacity, self.n_bins
            self.n_bins += 1
        if free_space > length:
            self.bins_by_space.setdefault(free_space - length, []).append(bin_id)
            self.spaces |= 1 << (free_space - length)
            self.n_open += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self.bins_by_space[free_space]
        if len(bins) == 1:
            self.spaces ^= 1 << free_space
        self.n_open -= 1
        return bins.pop()


class TextEncoder:
    """An encoder built from a ``tokenizers`` definition. Caches words per worker if the tokenizer drops whitespace."""

    def __init__(self, definition: str) -> None:
        self.definition = definition

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        return (
            self._cache.encode(split_words(texts))
            if self._cache
            else _encode(self._tokenizer, texts)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache | None:
        """The word cache, or None if per-word encoding changes the ids of a probe with whitespace and added tokens."""
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array(
            [
                f" One two,  3\tfour\r\n\nfive\v6\f(seven) {string.ascii_lowercase} {added_tokens} "
            ]
        )
        cache = WordCache(self._encode_words)
        return (
            cache
            if cache.encode(split_words(probe)) == _encode(self._tokenizer, probe)
            else None
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. Those matching ``[a-z]+`` skip normalisation and pre-tokenisation, which halves the work."""
        is_ascii_lower = pc.match_substring_regex(words, "^[a-z]+$").to_numpy(
            zero_copy_only=False
        )
        model_only_tokenizer = Tokenizer(self._tokenizer.model)
        parts = [
            _encode(self._tokenizer, words.filter(~is_ascii_lower)),
            _encode(model_only_tokenizer, words.filter(is_ascii_lower)),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_ascii_lower, kind="stable"))
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Run :func:`tokenize_and_split` and :func:`pack_pieces`, returning each piece's ids and sequence position."""
    return pack_pieces(
        tokenize_and_split(documents, tokenizer_file, capacity, eos_id),
        estimate_num_shards(documents),
        capacity,
    )


def estimate_num_shards(documents: DataFrame) -> int:
    """Return the number of shards to pack independently, based on the document count."""
    return max(1, math.ceil(documents.count() / SHARD_DOCUMENTS))


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each full ``text``, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``. A null
    or empty text produces only ``eos_id``. Each row is a separate document, even if its id is null or duplicated. Other
    columns are ignored.
    """
    encoder = broadcast_model(
        documents.sparkSession,
        TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8")),
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches, "text", _CHUNK_BYTES):
            encoded = encoder.value.encode(chunk["text"])
            n_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(n_tokens - 1), eos_id
            ).astype("<u4")
            n_pieces = -(-n_tokens // capacity)
            rows = np.repeat(np.arange(len(n_tokens)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_tokens), n_pieces)
            lengths = np.minimum(n_tokens[rows] - piece_indices * capacity, capacity)
            columns = [
                chunk["doc_id"].take(rows),
                piece_indices.astype(np.int32),
                piece_indices * capacity,
                lengths,
            ]
            names = ["doc_id", "piece", "start", "length", "ids"]
            yield pa.record_batch(
                [*columns, to_binary_array(ids, sizes_to_offsets(lengths))], names
            )

    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    n_shards: int,
    capacity: int = SEQUENCE_TOKENS,
    max_open: int = 2048,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on pieces with ``doc_id``, ``piece`` and ``length`` columns.

    Pieces are spread evenly over ``n_shards`` partitions in hash order, so no packer receives a skewed source or a run
    of equal lengths. Each packer keeps at most ``max_open`` sequences open, buffers that many pieces, and places them
    longest first. Ties go to the most recently used sequence. Only the lengths are sent to Python. Partitioning is
    stable across task retries but may differ between queries, so materialise the result before reading it twice.
    """

    def pack_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packer = BestFitPacker(capacity, max_open)
        base_id = TaskContext.get().partitionId() << 32
        for lengths in batched(
            (length for batch in batches for length in batch.to_pylist()), max_open
        ):
            order, placements = np.argsort(
                np.negative(lengths), kind="stable"
            ), np.empty((len(lengths), 2), np.int64)
            placements[order] = [packer.place(lengths[i]) for i in order]
            yield to_struct_array(
                sequence_id=base_id + placements[:, 0], offset=placements[:, 1]
            )

    shuffled = pieces.repartition(n_shards).sortWithinPartitions(
        xxhash64("doc_id", "piece"), "length"
    )
    # Each placement depends on earlier rows, so Spark must not re-evaluate this UDF or push a filter below it.
    placement = arrow_udf(
        pack_partition, "sequence_id bigint, offset bigint"
    ).asNondeterministic()("length")
    packed = shuffled.drop("sequence_id", "offset").withColumn("sequence_id", placement)
    return with_struct_fields(packed, col("sequence_id"), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens`` and the ``pieces`` that mark attention boundaries."""
    return packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        expr("sum(length) AS n_tokens"),
        expr(
            "array_sort(collect_list(struct(offset, length, doc_id, piece))) AS pieces"
        ),
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    texts = texts.cast(pa.string())
    parts = [pa.array([], _TOKEN_IDS_TYPE)]
    for rows in iter_text_chunks(texts, 2**10):
        encodings = tokenizer.encode_batch_fast(
            texts[rows].to_pylist(), add_special_tokens=False
        )
        parts.append(
            pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        )
    return pa.concat_arrays(parts)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
