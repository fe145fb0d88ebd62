"""Two-level spherical k-means, which finds a vector's nearest cells in O(sqrt(n_cells)) comparisons."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heliofleet.llm.batches import sizes_to_offsets, concat_ranges

_PRODUCTS_PER_BATCH = 2**22


@dataclass(frozen=True)
class Cells:
    """Unit-length centroids, where ``centroids[offsets[r]:offsets[r + 1]]`` subdivide coarse cell ``regions[r]``."""

    regions: np.ndarray
    offsets: np.ndarray
    centroids: np.ndarray

    def nearest(
        self, unit_vectors: np.ndarray, probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's ``probes`` nearest cells and their cosine similarities, most similar first.

        Only the ``2 * probes`` nearest regions are searched.
        """
        region_scores = unit_vectors @ self.regions.T
        probe_mask = (
            region_scores >= np.sort(region_scores, axis=1)[:, -2 * probes :][:, :1]
        )
        cells = np.zeros((len(unit_vectors), probes), np.int32)
        cosines = np.full((len(unit_vectors), probes), -np.inf)
        for region_mask, start, stop in zip(
            probe_mask.T, self.offsets, self.offsets[1:]
        ):
            region_rows = np.flatnonzero(region_mask)
            for offset, scores in iter_dot_product_batches(
                unit_vectors[region_rows], self.centroids[start:stop]
            ):
                rows = region_rows[offset : offset + len(scores)]
                candidates = np.hstack(
                    [cells[rows], np.broadcast_to(np.arange(start, stop), scores.shape)]
                )
                scores = np.hstack([cosines[rows], scores])
                top = np.argpartition(-scores, range(probes), axis=1)[:, :probes]
                cells[rows], cosines[rows] = np.take_along_axis(
                    candidates, top, 1
                ), np.take_along_axis(scores, top, 1)
        return cells, cosines


def fit_cells(
    points: np.ndarray, n_cells: int, iterations: int, max_cosine: float
) -> Cells:
    """Fit about ``n_cells`` cells, deduplicating centroids whose cosine similarity is at least ``max_cosine``.

    ``points`` must be unit vectors in random order.
    """
    regions = _fit_kmeans(points, math.isqrt(n_cells), iterations, max_cosine)
    used_regions, labels = np.unique(
        _find_nearest_centroids(points, regions), return_inverse=True
    )
    groups = [points[labels == region] for region in range(len(used_regions))]
    centroids = [
        _fit_kmeans(
            group, math.ceil(n_cells * len(group) / len(points)), iterations, max_cosine
        )
        for group in groups
    ]
    return Cells(
        regions[used_regions],
        sizes_to_offsets([len(group) for group in centroids]),
        np.vstack(centroids),
    )


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return the vectors as an L2-normalized matrix with ``dim`` columns.

    To allow cell assignment, shorter vectors are zero-padded and longer ones are summed by index modulo ``dim``.
    """
    sizes = pc.list_value_length(vectors).to_numpy().astype(np.int64)
    values = pc.list_flatten(vectors).to_numpy().astype(float)
    # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
    exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), sizes_to_offsets(sizes)[:-1])
    )[1]
    values = np.ldexp(values, np.repeat(-exponents, sizes))
    if (sizes != dim).any():
        flat_indices = (
            np.repeat(np.arange(len(sizes)) * dim, sizes)
            + concat_ranges(np.zeros_like(sizes), sizes) % dim
        )
        values = np.bincount(flat_indices, values, len(sizes) * dim)
    matrix = values.reshape(-1, dim)
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def iter_dot_product_batches(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Compute ``left @ right.T`` in size-bounded batches of rows, yielding ``(start_row, products)`` for each."""
    batch_size = max(1, _PRODUCTS_PER_BATCH // max(1, len(right)))
    for start in range(0, len(left), batch_size):
        yield start, left[start : start + batch_size] @ right.T


def _fit_kmeans(
    points: np.ndarray, k: int, iterations: int, max_cosine: float
) -> np.ndarray:
    centroids = points[:k]
    for _ in range(iterations):
        # Drop near-duplicate centroids, which would split a large duplicate group across cells that are never compared.
        duplicate_masks = (
            np.tril(scores >= max_cosine, start - 1).any(axis=1)
            for start, scores in iter_dot_product_batches(centroids, centroids)
        )
        centroids = centroids[~np.concatenate(list(duplicate_masks))]
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(points, centroids), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            scores.argmax(axis=1)
            for _, scores in iter_dot_product_batches(points, centroids)
        ]
    )
