"""SimHash fingerprints and exact Hamming distance search (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    struct,
    xxhash64,
)

from heliofleet.functions.columns import alias_exprs
from heliofleet.llm.batches import apply_text_udf
from heliofleet.llm.links import (
    EDGE_SCHEMA,
    find_connected_components,
    label_components,
    find_spanning_edges,
    assign_tiles,
)
from heliofleet.llm.words import count_pairs, normalize_texts, split_words
from heliofleet.scaling.checkpoints import checkpoint
from heliofleet.scaling.joins import join_lookup

BITS = 64
MAX_WORD_WEIGHT = 12

_SIGNS = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1


def simhash(text: str | Column) -> Column:
    """Compute the 64-bit SimHash of a full text, ignoring case and punctuation; 0 if it is null or has no words.

    Each distinct word contributes its hash bits, weighted by its length times ``1 + ln(count)``; a tied bit is 0.
    Length is a proxy for rarity, so a fingerprint depends only on its text and is comparable across corpora.
    """
    return apply_text_udf(fingerprints_of, text, "bigint")


def hamming_similarity(left: str | Column, right: str | Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    left, right = (
        col(column) if isinstance(column, str) else column for column in (left, right)
    )
    return 1 - bit_count(left.bitwiseXOR(right)) / BITS


def fingerprints_of(texts: pa.Array) -> pa.Array:
    """Compute :func:`simhash` for a chunk of texts. Weights are integer-valued, so sums are exact in any order."""
    words = split_words(normalize_texts(texts))
    rows, codes, counts = count_pairs(words.rows, words.codes)
    lengths = np.minimum(pc.utf8_length(words.distinct).to_numpy(), MAX_WORD_WEIGHT)
    weights = lengths[codes] * np.rint(16 * (1 + np.log(counts)))
    hash_bytes = words.hashes().astype("<u8").view(np.uint8).reshape(-1, 8)
    # Aggregate weights by byte value first to process eight bits at a time.
    byte_totals = [
        np.bincount(rows * 256 + byte[codes], weights, len(texts) * 256)
        for byte in hash_bytes.T
    ]
    bit_sums = np.hstack([total.reshape(-1, 256) @ _SIGNS for total in byte_totals])
    return pa.array(np.packbits(bit_sums > 0, axis=1).view("<i8").ravel())


def build_table_masks(radius: int, n_blocks: int) -> list[int]:
    """Build the prefix bitmask of each permuted table, one per combination of ``n_blocks - radius`` blocks.

    Fingerprints within ``radius`` differ in at most that many blocks, so they share a prefix in at least one table.
    """
    if not 0 <= radius < n_blocks <= BITS:
        raise ValueError(
            f"A radius of {radius} needs more blocks than that, and {BITS} at most."
        )
    bounds = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    masks = [(1 << stop) - (1 << start) for start, stop in zip(bounds, bounds[1:])]
    return [
        int.from_bytes(sum(prefix).to_bytes(8), signed=True)
        for prefix in combinations(masks, n_blocks - radius)
    ]


def find_similar_fingerprints(
    df: DataFrame, radius: int = 3, prefix_blocks: int = 2, block_rows: int = 2048
) -> DataFrame:
    """Find all pairs ``a < b`` of distinct ``fingerprint`` values with a Hamming ``distance`` of at most ``radius``.

    Fingerprints are deduplicated and nulls are dropped; join on the fingerprint to recover the documents. For large
    clusters, prefer :func:`group_similar_fingerprints`, whose output size is linear.

    Args:
        prefix_blocks: How many of the ``radius + prefix_blocks`` blocks form a table's prefix. Higher values give more
            tables but smaller buckets: for radius 3, 2 gives 10 tables of about 26 bits and 3 gives 20 of 32 bits.
        block_rows: Buckets with more rows than this are split into blocks of this size and compared in tiles.
    """
    pairs = _search(
        _get_distinct_fingerprints(df),
        build_table_masks(radius, radius + prefix_blocks),
        radius,
        block_rows,
        spanning=False,
    )
    return pairs.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "bit_count(a ^ b) AS distance"
    ).distinct()


def group_similar_fingerprints(
    df: DataFrame, radius: int = 3, prefix_blocks: int = 2, block_rows: int = 2048
) -> DataFrame:
    """Add or replace ``component_id``: the lowest ``doc_id`` connected through Hamming distances of at most ``radius``.

    ``df`` is scanned several times, so persist it first. A row with a null fingerprint is its own component, and a
    null id never identifies a component. Duplicate rows and all other columns are preserved. See
    :func:`find_similar_fingerprints` for the options.
    """
    edges = _search(
        _get_distinct_fingerprints(df),
        build_table_masks(radius, radius + prefix_blocks),
        radius,
        block_rows,
        spanning=True,
    )
    clusters = find_connected_components(edges.distinct()).toDF(
        "fingerprint", "cluster"
    )
    nested = df.drop("component_id").select(
        "doc_id", "fingerprint", struct("*").alias("whole")
    )
    clustered = join_lookup(nested, clusters, ["fingerprint"], "left", "doc_id")
    clustered = clustered.withColumn("cluster", coalesce("cluster", "fingerprint"))
    min_ids = (
        clustered.groupBy("cluster")
        .agg(*alias_exprs(lowest="min(doc_id)", n="count(*)"))
        .filter("n > 1")
        .drop("n")
    )
    return join_lookup(clustered, min_ids, ["cluster"], "left", "doc_id").selectExpr(
        "whole.*", "coalesce(lowest, doc_id) AS component_id"
    )


def _get_distinct_fingerprints(df: DataFrame) -> DataFrame:
    return checkpoint(
        df.select("fingerprint").filter("fingerprint IS NOT NULL").distinct()
    )


def _search(
    fingerprints: DataFrame,
    masks: list[int],
    radius: int,
    block_rows: int,
    spanning: bool,
) -> DataFrame:
    """Find pairs within ``radius`` in each table's buckets, or only their components' spanning edges if ``spanning``."""
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    large_buckets = (
        entries.groupBy("bucket")
        .agg(*alias_exprs(blocks=f"ceil(count(*) / {block_rows})"))
        .filter("blocks > 1")
    )
    tiles = assign_tiles(
        join_lookup(entries, large_buckets, ["bucket"], "left", "fingerprint"),
        "fingerprint",
        "nvl(blocks, 1)",
    )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_ids in _rebatch_by_tile(batches):
            values = batch["fingerprint"].to_numpy()
            index_pairs = _find_pairs_within_radius(
                values, tile_ids, batch["side"].to_numpy(), radius
            )
            if spanning:
                roots = np.arange(len(values))
                for a, b in index_pairs:
                    roots = label_components(len(values), roots[a], roots[b])[roots]
                yield pa.record_batch(
                    list(find_spanning_edges(values, values[roots])), ["a", "b"]
                )
            else:
                yield from (
                    pa.record_batch({"a": values[a], "b": values[b]})
                    for a, b in index_pairs
                )

    entries = tiles.select("bucket", "tile", "side", "fingerprint").repartition(
        "bucket", "tile"
    )
    return entries.sortWithinPartitions("bucket", "tile").mapInArrow(
        find_edges, EDGE_SCHEMA
    )


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield sorted rows in batches aligned to tile boundaries, with a batch-local tile id for each row."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        is_boundary = (np.diff(rows["bucket"].to_numpy()) != 0) | (
            np.diff(rows["tile"].to_numpy()) != 0
        )
        tile_ids = np.concatenate([[0], np.cumsum(is_boundary)])
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        yield rows[:last_tile_start], tile_ids[:last_tile_start]
        remainder = rows[last_tile_start:]
    if remainder is not None:
        yield remainder, np.zeros(len(remainder), int)


def _find_pairs_within_radius(
    values: np.ndarray, tile_ids: np.ndarray, sides: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within ``radius``, comparing each tile's rows at increasing offsets, vectorized over tiles."""
    left = np.arange(len(values))
    tile_ids = np.append(tile_ids, -1)
    offset = 1
    while len(left := left[tile_ids[left] == tile_ids[left + offset]]):
        distances = np.bitwise_count(
            (values[left] ^ values[left + offset]).view(np.uint64)
        )
        if len(
            matches := left[
                (distances <= radius) & (sides[left] == -sides[left + offset])
            ]
        ):
            yield matches, matches + offset
        offset += 1
