"""Near-duplicate candidate generation with an LSH forest (Bawa, Condie and Ganesan, 2005), stored as sorted labels.

In each tree, a document's label is a string of MinHash digits. Sorting places it next to the labels with which it
shares the longest prefix. A *region* is a maximal subtree with at most ``region_size`` documents, so the prefix that
candidates must share is short where documents are sparse and long where they are dense.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from heliofleet.llm.batches import matrix_to_binary, binary_to_matrix
from heliofleet.llm.links import find_spanning_edges
from heliofleet.llm.minhash import ShingleSets
from heliofleet.scaling.checkpoints import checkpoint

SKETCH_BITS = 256


@dataclass(frozen=True)
class LshForest:
    """An LSH forest of ``trees`` trees (at most 256), whose labels have ``depth`` one-byte digits.

    For regions at depth ``d``, a pair with similarity ``s`` is missed with probability ``(1 - s**d) ** trees``.
    For ``s = 0.8``, the defaults give 3e-8 at depth 3 and 7e-4 at depth 6, which allows for 2**48 regions.
    """

    trees: int = 24
    depth: int = 12
    region_size: int = 32

    def sign(self, shingle_sets: ShingleSets) -> tuple[pa.Array, pa.Array]:
        """Return each set's label digits for all trees, and a one-bit MinHash sketch for estimating similarity."""
        signatures = shingle_sets.signatures(max(self.trees * self.depth, SKETCH_BITS))
        bits = (signatures[:, :SKETCH_BITS] >> np.uint64(63)).astype(np.uint8)
        digits = signatures[:, : self.trees * self.depth].astype(np.uint8)
        return matrix_to_binary(digits), matrix_to_binary(np.packbits(bits, axis=1))

    def regions(self, labels: np.ndarray) -> np.ndarray:
        """Return the region id of each label. Labels must be sorted and prefixed with their tree index."""
        prefix_lengths = np.logical_and.accumulate(
            labels[1:] == labels[:-1], axis=1
        ).sum(axis=1, dtype=np.uint8)
        # A prefix shared by region_size + 1 consecutive labels exceeds the size limit, so regions start below it.
        split_depths = sliding_window_view(
            np.pad(prefix_lengths, self.region_size), self.region_size
        ).min(axis=1)
        split_depths = sliding_window_view(split_depths, self.region_size).max(axis=1)[
            1:-1
        ]
        return np.concatenate([[0], np.cumsum(prefix_lengths <= split_depths)])


def find_candidate_edges(
    signatures: DataFrame, forest: LshForest, min_similarity: float
) -> DataFrame:
    """Return edges ``(a, b)`` that connect all candidates in ``signatures`` (``doc_id``, ``digits``, ``sketch``).

    Candidates share a region or are adjacent in at least one tree, and have sketches that do not rule out
    ``min_similarity``. Labels are range-partitioned evenly, so a hot prefix is distributed across many tasks. A second
    pass rescans the rows on both sides of each partition boundary.
    """
    flip_prob = (1 - min_similarity) / 2
    max_hamming = SKETCH_BITS * flip_prob + 5 * math.sqrt(
        SKETCH_BITS * flip_prob * (1 - flip_prob)
    )

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = tail = None
        for batch in filter(len, batches):
            rows = batch if tail is None else pa.concat_batches([tail, batch])
            if head is None or len(head) < forest.region_size:
                head = rows[: forest.region_size]
            tail = rows[-forest.region_size :]
            a, b = _find_neighbour_edges(rows, forest, max_hamming)
            nulls = pa.nulls(len(a), batch["label"].type)
            yield pa.record_batch({"a": a, "label": nulls, "sketch": nulls, "b": b})
        for boundary in () if head is None else (head, tail):
            yield pa.record_batch(
                [*boundary.columns, pa.nulls(len(boundary), pa.int64())],
                [*boundary.column_names, "b"],
            )

    def sort_and_scan(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("label", "a").mapInArrow(
            scan, "a long, label binary, sketch binary, b long"
        )

    label_expr = f"concat(unhex(hex(tree)), substring(digits, tree * {forest.depth} + 1, {forest.depth}))"
    leaves = signatures.withColumn(
        "tree", expr(f"explode(sequence(0, {forest.trees - 1}))")
    )
    leaves = leaves.selectExpr("doc_id AS a", f"{label_expr} AS label", "sketch")
    first_pass = checkpoint(sort_and_scan(leaves.repartitionByRange("label", "a")))
    boundary_rows = first_pass.filter("b IS NULL").selectExpr(
        "a", "label", "sketch", "substring(label, 1, 1) AS tree"
    )
    second_pass = sort_and_scan(
        boundary_rows.repartition("tree").distinct().drop("tree")
    )
    return (
        first_pass.union(second_pass)
        .filter("b IS NOT NULL")
        .select("a", "b")
        .distinct()
    )


def _find_neighbour_edges(
    batch: pa.RecordBatch, forest: LshForest, max_hamming: float
) -> tuple[np.ndarray, np.ndarray]:
    ids = batch["a"].to_numpy()
    sketches = binary_to_matrix(batch["sketch"], np.uint64).T.copy()
    regions = np.append(forest.regions(binary_to_matrix(batch["label"], np.uint8)), -1)
    left, a, b = np.arange(len(ids) - 1), [], []
    for offset in range(1, forest.region_size + 1):
        right = left + offset
        distances = sum(
            np.bitwise_count(word[left] ^ word[right]).astype(np.int16)
            for word in sketches
        )
        a.append(left[distances <= max_hamming])
        b.append(a[-1] + offset)
        left = left[regions[left] == regions[right + 1]]
    return find_spanning_edges(ids[np.concatenate(a)], ids[np.concatenate(b)])
