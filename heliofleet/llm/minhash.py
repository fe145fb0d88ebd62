"""Word-shingle sets, MinHash signatures and exact intersection sizes, computed for one chunk of texts at a time."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from heliofleet.llm.batches import mix64, sizes_to_offsets, concat_ranges
from heliofleet.llm.words import split_words

_COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class ShingleSets:
    """One sorted set of 64-bit shingle hashes per text, concatenated into a flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set."""
        shingle_sets = np.split(self.hashes, sizes_to_offsets(self.sizes)[1:-1])
        return pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        )

    def signatures(self, n_permutations: int) -> np.ndarray:
        """Return the MinHash signature of each set: a hash of its minimum under each permutation."""
        non_empty = self.sizes > 0
        starts = sizes_to_offsets(self.sizes)[:-1][non_empty]
        values = (self.hashes >> np.uint64(32)).astype(np.uint32) | 1
        multipliers = (
            mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        min_hashes = np.zeros((n_permutations, len(self.sizes)), np.uint64)
        permuted = np.empty_like(values)
        for row, multiplier in zip(min_hashes, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return mix64(min_hashes.T)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return pairwise intersection sizes of the ``left`` and ``right`` sets, using blocked matrix products."""
        order = np.argsort(self.hashes)
        set_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]
        hashes = self.hashes[order]
        equals_previous = np.zeros(len(hashes) + 1, bool)
        equals_previous[1:-1] = hashes[1:] == hashes[:-1]
        is_shared = equals_previous[:-1] | equals_previous[1:]
        set_indices = set_indices[is_shared]
        columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
        n_columns = columns.max(initial=-1) + 1
        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, n_columns, _COLUMNS_PER_BATCH):
            entries = slice(
                *np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH])
            )
            incidence = np.zeros(
                (len(self.sizes), min(_COLUMNS_PER_BATCH, n_columns - start)),
                np.float32,
            )
            incidence[set_indices[entries], columns[entries] - start] = 1
            intersection_sizes += (incidence[left] @ incidence[right].T).astype(
                np.int64
            )
        return intersection_sizes


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Build each text's set of distinct shingles of ``shingle_words`` words, after lowercasing ASCII letters.

    A text with fewer words produces a single shingle of all its words. A text with no words produces an empty set.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = words.sizes()
    # Zero-pad each text so that its last shingles do not extend into the next text.
    starts = sizes_to_offsets(n_words + shingle_words)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = words.hashes()[words.codes]
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_starts = concat_ranges(starts[:-1], n_shingles)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for word_offset in range(shingle_words):
        hashes = mix64(hashes + padded[shingle_starts + word_offset])

    offsets = sizes_to_offsets(n_shingles).tolist()
    for start, stop in zip(offsets, offsets[1:]):
        hashes[start:stop].sort()
    rows = np.repeat(np.arange(len(texts)), n_shingles)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return ShingleSets(
        hashes[is_first], np.bincount(rows[is_first], minlength=len(texts))
    )
