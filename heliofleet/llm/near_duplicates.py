"""Near-duplicate document detection using the Jaccard similarity of word shingles.

1. Link documents with identical shingle sets to their minimum id, which represents them in the later steps.
2. Group candidates into clusters (the ``family`` column) using an LSH forest over MinHash signatures.
3. Verify edges within each cluster against the full sets, in blocks of bounded size. Blocks emit only spanning edges.
4. In multi-block clusters, compare the members still outside the largest component with all other members.

The result is exact within each cluster, and document pairs are never joined with their texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from heliofleet.functions.columns import alias_exprs
from heliofleet.llm.batches import (
    apply_text_udf,
    iter_row_chunks,
    to_struct_array,
    sanitize_text,
)
from heliofleet.llm.forest import LshForest, find_candidate_edges
from heliofleet.llm.links import (
    EDGE_SCHEMA,
    find_connected_components,
    label_components,
    find_spanning_edges,
    get_tile_sides,
    assign_tiles,
)
from heliofleet.llm.minhash import build_shingle_sets
from heliofleet.scaling.checkpoints import (
    checkpoint,
    checkpoint_with_stats,
    scratch_table,
)
from heliofleet.scaling.joins import join_lookup


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for linking documents whose ``shingle_words``-word shingles reach ``min_percent`` Jaccard similarity.

    A task compares at most about twice ``block_rows`` documents or ``block_bytes`` of text; neither affects the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    forest: LshForest = LshForest()
    block_rows: int = 1024
    block_bytes: int = 2**22


def group_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (its connected component's minimum id) and ``kept`` per row.

    Full texts are compared using 64-bit shingle hashes. Null texts and texts without words have no shingles and match
    nothing. Rows with a null id also match nothing and are kept. Rows sharing an id are treated as one document that
    can match through any of its texts, and each row is returned. Other columns are ignored; empty input gives no rows.
    """

    def compute_signatures(texts: pa.Array) -> pa.StructArray:
        shingle_sets = build_shingle_sets(texts, config.shingle_words)
        digits, sketch = config.forest.sign(shingle_sets)
        return to_struct_array(
            n_shingles=shingle_sets.sizes,
            digest=shingle_sets.digests(),
            digits=digits,
            sketch=sketch,
        )

    texts = documents.select(col("doc_id").cast("bigint"), "text")
    signature = apply_text_udf(
        compute_signatures,
        "text",
        "n_shingles bigint, digest binary, digits binary, sketch binary",
    )
    signatures = scratch_table(
        texts.select("doc_id", signature.alias("signature")).select(
            "doc_id", "signature.*"
        )
    )
    eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = scratch_table(
        eligible.groupBy("digest").agg(
            *alias_exprs(
                n_copies="count(*)",
                doc_id="min(doc_id)",
                digits="first(digits)",
                sketch="first(sketch)",
            )
        )
    )
    duplicate_sets = distinct_sets.filter("n_copies > 1").selectExpr(
        "digest", "doc_id AS b"
    )
    exact_edges = join_lookup(
        eligible.selectExpr("digest", "doc_id AS a"),
        duplicate_sets,
        ["digest"],
        "inner",
        "a",
    ).select("a", "b")

    clusters = find_connected_components(
        find_candidate_edges(distinct_sets, config.forest, config.min_percent / 100)
    ).toDF("doc_id", "family")
    members = (
        join_lookup(texts, clusters, ["doc_id"], "inner", "text")
        .withColumn("text", sanitize_text("text"))
        .distinct()
    )
    components = find_connected_components(
        _verify_candidates(scratch_table(members), config).union(exact_edges)
    ).toDF("doc_id", "lowest")
    return join_lookup(
        signatures.select("doc_id", "n_shingles"),
        components,
        ["doc_id"],
        "left",
        "n_shingles",
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(lowest, doc_id) AS component_id",
        "coalesce(lowest = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the original rows kept by :func:`group_near_duplicates`, deduplicated on id and text."""
    results_by_id = (
        group_near_duplicates(documents, config)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    duplicate_ids = results_by_id.agg(
        *alias_exprs(kept="max(kept)", n_rows="count(*)")
    ).filter("NOT kept OR n_rows > 1")
    duplicate_ids = checkpoint_with_stats(
        duplicate_ids.drop("n_rows"), n_repeated="count_if(kept)"
    )
    rows = documents.select("doc_id", struct("*").alias("whole"))
    retained = join_lookup(
        rows, duplicate_ids, ["doc_id"], "left_anti", "whole.text"
    ).select("whole")
    if duplicate_ids.figures["n_repeated"]:
        repeated_id_rows = join_lookup(
            rows,
            duplicate_ids.rows.filter("kept"),
            ["doc_id"],
            "left_semi",
            "whole.text",
        )
        deduplicated = repeated_id_rows.groupBy("doc_id", "whole.text").agg(
            *alias_exprs(whole="min_by(whole, to_json(whole))")
        )
        retained = retained.union(deduplicated.select("whole"))
    return retained.select("whole.*")


def _verify_candidates(members: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return edges that give the same connected components as an all-pairs comparison within each cluster."""
    members = members.selectExpr(
        "*",
        f"greatest(1D / {config.block_rows}, octet_length(text) / {config.block_bytes}D) AS weight",
    )
    large_clusters = checkpoint_with_stats(
        members.groupBy("family")
        .agg(*alias_exprs(blocks="ceil(sum(weight))"))
        .filter("blocks > 1")
    )
    # Hash each member of a large cluster to two blocks, so that the blocks overlap and their components merge.
    block_exprs = ", ".join(
        f"pmod(xxhash64(doc_id, text, {salt}), coalesce(blocks, 1))" for salt in (1, 2)
    )
    tiles = join_lookup(members, large_clusters, ["family"], "left", "doc_id")
    tiles = tiles.selectExpr(
        "*", f"explode(array_distinct(array({block_exprs}))) AS tile", "0Y AS side"
    )
    edges = _compare_tiles(tiles, config)
    if large_clusters.n_rows:
        edges = checkpoint(edges)
        partial_components = find_connected_components(
            join_lookup(edges, large_clusters, ["family"], "left_semi", "a")
        ).toDF("doc_id", "lowest")
        large_cluster_members = join_lookup(
            members, large_clusters, ["family"], "left_semi", "doc_id"
        )
        edges = edges.union(
            _find_remaining_edges(
                join_lookup(
                    large_cluster_members,
                    partial_components,
                    ["doc_id"],
                    "left",
                    "text",
                ),
                config,
            )
        )
    return edges.select("a", "b")


def _find_remaining_edges(members: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Compare every pair in a cluster that could still merge its current components, identified by ``lowest``."""
    shingle_count = apply_text_udf(
        lambda texts: pa.array(build_shingle_sets(texts, config.shingle_words).sizes),
        "text",
        "bigint",
    )
    id_cols = alias_exprs(
        part="coalesce(lowest, doc_id)", member="xxhash64(doc_id, text)"
    )
    members = scratch_table(members.select("*", shingle_count.alias("size"), *id_cols))
    largest_components = (
        members.groupBy("family", "part")
        .count()
        .groupBy("family")
        .agg(*alias_exprs(main="max((count, part)).part"))
    )
    candidates = members.join(
        _find_unmatchable_members(members, config), "member", "left_anti"
    )
    candidates = join_lookup(
        candidates, largest_components, ["family"], "inner", "member"
    ).withColumn("settled", expr("part = main"))
    block_counts = candidates.groupBy("family").agg(
        *alias_exprs(
            blocks="ceil(sum(if(settled, 0, weight)))",
            settled_blocks="ceil(sum(if(settled, weight, 0)))",
        )
    )
    with_block_counts = join_lookup(
        candidates, block_counts, ["family"], "inner", "member"
    )
    return _compare_tiles(
        assign_tiles(
            with_block_counts, "member", "blocks", "settled", "settled_blocks"
        ),
        config,
    )


def _find_unmatchable_members(
    members: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return members that cannot reach the threshold because too many of their shingles are unique in their cluster.

    Pruning them avoids pairwise comparisons between texts that only share a template.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            shingle_sets = build_shingle_sets(chunk["text"], config.shingle_words)
            exploded = chunk.drop_columns("text").take(
                np.repeat(np.arange(len(chunk)), shingle_sets.sizes)
            )
            yield exploded.append_column(
                "shingle", pa.array(shingle_sets.hashes.view(np.int64))
            )

    unique_shingle_counts = (
        members.select("family", "member", "size", "text")
        .mapInArrow(
            explode_shingles,
            "family bigint, member bigint, size bigint, shingle bigint",
        )
        .groupBy("family", "shingle")
        .agg(*alias_exprs(n_owners="count(*)", member="min(member)", size="min(size)"))
        .filter("n_owners = 1")
        .groupBy("family", "member", "size")
        .agg(*alias_exprs(n_own="count(*)"))
    )
    # Jaccard upper bound: a match has all the non-unique shingles, and the union is its set plus the unique ones.
    min_sizes = (
        members.filter("size > 0")
        .groupBy("family")
        .agg(*alias_exprs(smallest="min(size)"))
    )
    below_threshold = f"100 * (size - n_own) < {config.min_percent} * greatest(size, smallest + n_own)"
    return checkpoint(
        join_lookup(
            checkpoint(unique_shingle_counts), min_sizes, ["family"], "inner", "member"
        ).filter(below_threshold)
    )


def _compare_tiles(tiles: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingle_sets, (left, right) = build_shingle_sets(
            tile["text"].combine_chunks(), config.shingle_words
        ), get_tile_sides(tile)
        intersection_sizes = shingle_sets.overlaps(left, right)
        union_sizes = (
            shingle_sets.sizes[left, None]
            + shingle_sets.sizes[right]
            - intersection_sizes
        )
        rows, columns = np.nonzero(
            (100 * intersection_sizes >= config.min_percent * union_sizes)
            & (intersection_sizes > 0)
        )
        ids = tile["doc_id"].to_numpy()
        a, b = find_spanning_edges(
            ids, ids[label_components(len(ids), left[rows], right[columns])]
        )
        return pa.table(
            {"family": pa.repeat(tile["family"][0], len(a)), "a": a, "b": b}
        )

    grouped = tiles.select("family", "tile", "side", "doc_id", "text").groupBy(
        "family", "tile"
    )
    return grouped.applyInArrow(find_tile_edges, f"family bigint, {EDGE_SCHEMA}")
