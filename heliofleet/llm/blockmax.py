"""Exact top-k cosine similarity search for batches of sparse vectors, using a block-max inverted index.

Based on Ding and Suel, *Faster top-k document retrieval using block-max indexes*, 2011.
"""

from dataclasses import dataclass

import numpy as np

from heliofleet.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
)

# Round similarities to this many decimals so that ties do not depend on summation order.
_DECIMALS = 12
_TERMS_PER_BATCH = 2**14


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``n_rows`` rows in coordinate (COO) format, sorted by row and term."""

    n_rows: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of non-zero entries in each row."""
        return np.bincount(self.rows, minlength=self.n_rows)

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Return a matrix of the selected rows, in the given order."""
        sizes = self.sizes()
        entry_indices = concat_ranges(sizes_to_offsets(sizes)[rows], sizes[rows])
        new_rows = np.repeat(np.arange(len(rows)), sizes[rows])
        return SparseRows(
            len(rows), new_rows, self.terms[entry_indices], self.values[entry_indices]
        )

    def distinct(self) -> tuple["SparseRows", np.ndarray]:
        """Return the distinct rows in order of first appearance, and the index of each original row among them."""
        entries = np.column_stack([self.terms, self.values]).ravel()
        inverse = (
            to_binary_array(entries, 2 * sizes_to_offsets(self.sizes()))
            .dictionary_encode()
            .indices.to_numpy()
        )
        return self.take(np.unique(inverse, return_index=True)[1]), inverse


class BlockMaxIndex:
    """An inverted index of non-negative unit vectors that stores the maximum weight of each posting list block."""

    def __init__(self, vectors: SparseRows, n_terms: int, block_size: int = 64) -> None:
        self.block_size = block_size
        self.n_blocks = max(1, -(-vectors.n_rows // block_size))
        # Group vectors into blocks by their highest-weighted term to keep the upper bounds tight.
        weight_order = np.lexsort((-vectors.values, vectors.rows))
        nonempty_rows, row_starts = np.unique(vectors.rows, return_index=True)
        top_terms = np.zeros(vectors.n_rows, np.int64)
        top_terms[nonempty_rows] = vectors.terms[weight_order[row_starts]]
        row_order = np.argsort(top_terms, kind="stable")
        self.members = np.full((self.n_blocks, block_size), -1)
        self.members.ravel()[: len(row_order)] = row_order

        blocks, slots = np.divmod(np.argsort(row_order)[vectors.rows], block_size)
        list_ids = vectors.terms * self.n_blocks + blocks
        posting_order = np.argsort(list_ids, kind="stable")
        self.slots = slots[posting_order].astype(np.int32)
        self.weights = vectors.values[posting_order]
        self.offsets = sizes_to_offsets(
            np.bincount(list_ids, minlength=n_terms * self.n_blocks)
        )
        self.maxima = np.zeros((n_terms, self.n_blocks))
        np.maximum.at(self.maxima.ravel(), list_ids, vectors.values)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of each query's ``k`` nearest neighbours.

        Results are sorted by descending similarity, then by row index. Vectors that share no term with the query are
        excluded; missing results are padded with row -1 and similarity 0.
        """
        top_ids = np.full((queries.n_rows, k), -1)
        cosines = np.zeros((queries.n_rows, k))
        sizes = queries.sizes()
        nonempty = np.flatnonzero(sizes)
        for batch in slice_by_size(sizes[nonempty], _TERMS_PER_BATCH):
            top_ids[nonempty[batch]], cosines[nonempty[batch]] = self._search(
                queries.take(nonempty[batch]), k
            )
        return top_ids, cosines

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scan each query's blocks by descending upper bound, stopping once none can reach its k-th best score."""
        term_bounds = queries.values[:, None] * self.maxima[queries.terms]
        block_bounds = np.add.reduceat(
            term_bounds, sizes_to_offsets(queries.sizes())[:-1]
        )
        top_ids = np.full((queries.n_rows, k), -1)
        cosines = np.zeros((queries.n_rows, k))
        active = np.arange(queries.n_rows)
        for blocks in np.argsort(-block_bounds, axis=1).T:
            upper_bound = block_bounds[active, blocks[active]]
            active = active[
                (upper_bound > 0)
                & (upper_bound + 10.0**-_DECIMALS >= cosines[active, -1])
            ]
            if not len(active):
                break
            block_scores = self._score(queries.take(active), blocks[active])
            can_improve = block_scores.max(axis=1) >= cosines[active, -1]
            rows = active[can_improve]
            candidates = np.hstack([top_ids[rows], self.members[blocks[rows]]])
            scores = np.hstack([cosines[rows], block_scores[can_improve]])
            best = np.lexsort((candidates, -scores))[:, :k]
            top_ids[rows], cosines[rows] = np.take_along_axis(
                candidates, best, 1
            ), np.take_along_axis(scores, best, 1)
        return top_ids, cosines

    def _score(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity between each query and every vector in its corresponding block."""
        list_ids = queries.terms * self.n_blocks + blocks[queries.rows]
        sizes = self.offsets[list_ids + 1] - self.offsets[list_ids]
        postings = concat_ranges(self.offsets[list_ids], sizes)
        flat_indices = (
            np.repeat(queries.rows * self.block_size, sizes) + self.slots[postings]
        )
        products = np.repeat(queries.values, sizes) * self.weights[postings]
        scores = np.bincount(flat_indices, products, queries.n_rows * self.block_size)
        return scores.reshape(-1, self.block_size).round(_DECIMALS)
