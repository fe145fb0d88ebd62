"""Batched Viterbi segmentation of equal-length words.

For a unigram model, the segmentation is the path of pieces with the highest total score. BPE scores only rank merges,
so their sum is meaningless; the BPE segmentation is the unique path on which no two adjacent pieces would have been
merged differently (Berglund and van der Merwe, *Formalizing BPE Tokenization*, 2023). The same search finds that path
by giving incompatible pairs a transition score of negative infinity.
"""

from functools import cached_property

import numpy as np

from heliofleet.llm.pieces.vocabulary import BPE, NORMAL, Vocabulary

NO_PIECE = -1

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_LATTICE_WIDTH = 4096
_MEMO_BITS = 21


class PieceTable:
    """A lookup table of segmentation pieces, sorted by hash, with a final entry for the ``unknown`` character."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = {
            piece: token_id
            for token_id, piece in enumerate(vocabulary.pieces)
            if vocabulary.kinds[token_id] == NORMAL
        }
        min_score = min(vocabulary.scores[token_id] for token_id in ids.values())
        ids |= dict.fromkeys(set("".join(ids)) - set(ids), NO_PIECE)
        hashes = {piece: _hash_piece(piece) for piece in ids}
        self.pieces = sorted(ids, key=hashes.get)
        self.unknown = len(ids)
        self.max_length = max(map(len, ids))
        self.keys = np.array([*map(hashes.get, self.pieces), 2**64 - 1], np.uint64)
        self.ids = np.array([*map(ids.get, self.pieces), NO_PIECE], np.int32)
        self.lengths = np.array([*map(len, self.pieces), 1])
        # As in SentencePiece, out-of-vocabulary characters score 10 below the minimum. The last score is for NO_PIECE.
        self.scores = np.append(
            np.where(
                self.ids < 0, min_score - 10, np.array(vocabulary.scores)[self.ids]
            ),
            -np.inf,
        )

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece index for each hash, or ``NO_PIECE`` if there is no match."""
        indices = np.searchsorted(self.keys, hashes)
        return np.where(self.keys[indices] == hashes, indices, NO_PIECE)

    def lattice(self, words: np.ndarray) -> np.ndarray:
        """Build the lattice of matching pieces, indexed by end position, word and piece length (longest first)."""
        max_length = min(self.max_length, words.shape[1])
        matches = np.full((words.shape[1], len(words), max_length), NO_PIECE, np.int32)
        hashes = char_hashes = words.T.astype(np.uint64) + np.uint64(1)
        for length in range(1, max_length + 1):
            matches[length - 1 :, :, -length] = self.probe(hashes)
            hashes = hashes[:-1] * _HASH_BASE + char_hashes[length:]
        matches[:, :, -1][matches[:, :, -1] == NO_PIECE] = self.unknown
        return matches


class MergeOrder:
    """The BPE merge sequence of each piece: the next merge score and the first and last parts at every step."""

    def __init__(self, table: PieceTable) -> None:
        self.table = table
        shape = (len(table.keys), table.max_length)
        self.powers = _HASH_BASE ** table.lengths.astype(np.uint64)
        self.next_score = np.full(shape, -np.inf)
        self.reachable = np.ones(len(table.keys), bool)
        self.first_part, self.last_part = np.full((2, *shape), table.unknown, np.int32)
        piece_to_index = {piece: index for index, piece in enumerate(table.pieces)}
        scores = dict(zip(table.pieces, table.scores.tolist()))
        for index, piece in enumerate(table.pieces):
            parts = list(piece)
            for step in range(len(piece)):
                self.first_part[index, step], self.last_part[index, step] = (
                    piece_to_index[parts[0]],
                    piece_to_index[parts[-1]],
                )
                merge_scores = [
                    scores.get(left + right, -np.inf)
                    for left, right in zip(parts, parts[1:])
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                self.next_score[index, step], pos = best_score, merge_scores.index(
                    best_score
                )
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self.reachable[index] = len(parts) == 1

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE segments each concatenated pair into the same two pieces. Recent results are cached."""
        pair_keys = left.astype(np.int64) << 31 | right
        slots = (
            pair_keys.view(np.uint64) * _HASH_BASE >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            self._memo[slots[misses]] = entries[misses] = pair_keys[
                misses
            ] << 1 | self._replay(left[misses], right[misses])
        return entries & 1 == 1

    @cached_property
    def _memo(self) -> np.ndarray:
        return np.full(2**_MEMO_BITS, -1)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges together and return True where none crosses the boundary. Leftmost wins ties."""
        table = self.table
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left_step = right_step = np.zeros(len(left), int)
        while len(pair_indices):
            left_part = self.last_part[left, left_step]
            right_part = self.first_part[right, right_step]
            boundary_score = table.scores[
                table.probe(
                    table.keys[left_part] * self.powers[right_part]
                    + table.keys[right_part]
                )
            ]
            left_score = self.next_score[left, left_step]
            right_score = self.next_score[right, right_step]
            is_compatible[pair_indices] = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            is_active = is_compatible[pair_indices] & (
                np.maximum(left_score, right_score) > -np.inf
            )
            advance_left = left_score >= right_score
            left_step = (left_step + advance_left)[is_active]
            right_step = (right_step + ~advance_left)[is_active]
            pair_indices = pair_indices[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_compatible


class Segmenter:
    """Segments words into the same pieces as SentencePiece."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.table = PieceTable(vocabulary)
        self.merges = MergeOrder(self.table) if vocabulary.model_kind == BPE else None
        self.gains = self.table.scores
        if self.merges:
            self.gains = np.where(np.append(self.merges.reachable, False), 0, -np.inf)

    def segment(self, words: np.ndarray) -> np.ndarray:
        """Return the piece ending at each character, or ``NO_PIECE``, for a code point matrix with one word per row."""
        n_words, length = words.shape
        rows = np.arange(n_words)
        overlap = self.table.max_length - 1
        best_scores = np.zeros((n_words, length + 1))
        backpointers = np.full((n_words, length + 1), self.table.unknown, np.int32)
        for window_start in range(0, length, _LATTICE_WIDTH):
            lattice = self.table.lattice(
                words[:, max(0, window_start - overlap) : window_start + _LATTICE_WIDTH]
            )
            for end, pieces in enumerate(
                lattice[min(window_start, overlap) :], window_start + 1
            ):
                pieces = pieces[:, -end:]
                starts = slice(end - pieces.shape[1], end)
                path_scores = best_scores[:, starts] + self.gains[pieces]
                if self.merges:
                    is_piece = pieces != NO_PIECE
                    path_scores[is_piece] += np.where(
                        self.merges.can_follow(
                            backpointers[:, starts][is_piece], pieces[is_piece]
                        ),
                        0,
                        -np.inf,
                    )
                best_indices = path_scores.argmax(axis=1)
                best_scores[:, end], backpointers[:, end] = (
                    path_scores[rows, best_indices],
                    pieces[rows, best_indices],
                )

        path = np.full(words.shape, NO_PIECE, np.int32)
        ends = np.full(n_words, length)
        while len(rows):
            path[rows, ends - 1] = pieces = backpointers[rows, ends]
            ends = ends - self.table.lengths[pieces]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return path


def _hash_piece(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value * int(_HASH_BASE) + ord(character) + 1) % 2**64
    return value
