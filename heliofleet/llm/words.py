"""Split batches of texts into dictionary-encoded words, so expensive operations run once per distinct word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from heliofleet.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
)

_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}\p{So}]"


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each punctuation or whitespace character with a space."""
    data, offsets = get_bytes_and_offsets(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " ")
    )
    return to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())


@dataclass(frozen=True)
class Words:
    """The words of ``n_texts`` texts in reading order: word ``i`` is ``distinct[codes[i]]``, in text ``rows[i]``."""

    n_texts: int
    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def sizes(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.bincount(self.rows, minlength=self.n_texts)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and the control characters from tab to carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).dictionary_encode()
    return Words(
        len(texts),
        pc.list_parent_indices(word_lists).to_numpy()[non_empty],
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def count_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, code) pairs in ascending order, with their counts."""
    pairs, counts = np.unique(rows.astype(np.int64) << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


class WordCache:
    """Per-worker cache of token IDs by word. Exceeding ``max_bytes`` evicts all but the latest batch's words."""

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.ListArray], max_bytes: int = 2**27
    ) -> None:
        self.encode_words = encode_words
        self.max_bytes = max_bytes
        self.words = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: Words) -> pa.ListArray:
        """Return the concatenated token IDs of each text's words."""
        ids_by_word = self._lookup(words.distinct.cast(pa.binary())).take(words.codes)
        offsets = ids_by_word.offsets.to_numpy()[sizes_to_offsets(words.sizes())]
        return pa.ListArray.from_arrays(offsets, ids_by_word.values)

    def _lookup(self, distinct_words: pa.Array) -> pa.ListArray:
        # Building the hash table from the batch's words and probing with the cached ones is cheaper than the reverse.
        batch_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        if len(uncached_words):
            cache_indices[cache_indices < 0] = len(self.words) + np.arange(
                len(uncached_words)
            )
            self.ids = pa.concat_arrays([self.ids, self.encode_words(uncached_words)])
            self.words = pa.concat_arrays([self.words, uncached_words])
        ids = self.ids.take(cache_indices)
        if self.words.nbytes + self.ids.nbytes > self.max_bytes:
            self.words, self.ids = distinct_words, ids
        return ids
