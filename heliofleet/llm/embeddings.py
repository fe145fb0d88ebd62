"""Near-duplicate detection for embeddings, using blockwise cosine similarity within spherical k-means cells.

Based on Abbas et al., *SemDeDup*, 2023. Each vector is assigned to several nearby cells so that pairs across a cell
boundary are still compared. Each pair is counted only in the lowest-numbered cell that both vectors share.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, struct

from heliofleet.functions.columns import alias_exprs
from heliofleet.llm.batches import broadcast_model
from heliofleet.llm.cells import (
    Cells,
    iter_dot_product_batches,
    fit_cells,
    normalize_vectors,
)
from heliofleet.llm.links import (
    find_connected_components,
    label_components,
    get_tile_sides,
    assign_tiles,
)
from heliofleet.scaling.checkpoints import scratch_table
from heliofleet.scaling.joins import join_lookup


@dataclass(frozen=True)
class CellIndexConfig:
    """Configuration for the k-means cell index. Centroids are fitted on a sample, but every vector is indexed.

    Attributes:
        cell_size: Target number of vectors per cell, counting each vector only in its nearest cell.
        probes: Number of nearest cells each vector is assigned to. Higher values improve recall at quadratic cost.
        sample_per_cell: Number of vectors sampled per cell to fit the centroids.
        max_values: Maximum total number of vector elements in the sample. This also caps the number of centroids at a
            quarter of the sampled vectors. Beyond that limit, cells grow larger and are compared in more tiles.
        block_rows: Block size used to split larger cells into tiles for comparison. Does not affect the result.
    """

    cell_size: int = 256
    probes: int = 4
    iterations: int = 6
    sample_per_cell: int = 32
    max_values: int = 2**24
    block_rows: int = 2048


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    index: CellIndexConfig = CellIndexConfig(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (lowest id in the connected component) and ``kept`` per row.

    Rows are linked if they share a cell and their double-precision cosine similarity is at least ``min_cosine``.
    Identical vectors are always linked and are deduplicated before comparison. ``n_links`` counts the other directly
    linked rows, including exact duplicates. Vectors of different dimensions are never linked. Vectors that are null,
    empty or zero, or contain a null or non-finite value, have no links. Rows with a null id have no links and are kept.
    Rows with the same id share a component. Other columns are ignored, and empty input returns an empty result.
    """
    is_valid = "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    hashed = embeddings.selectExpr(
        "CAST(vec_id AS BIGINT)", "embedding AS vector"
    ).selectExpr(
        "*",
        f"if({is_valid}, named_struct('high', xxhash64(vector), 'low', xxhash64(1, vector)), NULL) AS digest",
    )
    vectors = hashed.filter("digest IS NOT NULL")
    distinct = vectors.groupBy("digest").agg(
        *alias_exprs(vec_id="min(vec_id)", copies="count(*)", vector="first(vector)")
    )
    indexed = scratch_table(
        _assign_cells(
            distinct,
            _fit_cells_on_sample(vectors, min_cosine, index),
            min_cosine,
            index.probes,
        )
    )
    links = scratch_table(
        _compare_in_cells(indexed, min_cosine, index.block_rows).unionByName(
            _get_implied_edges(indexed)
        )
    )

    link_counts = links.groupBy("digest").agg(
        *alias_exprs(n_links="sum(n_links)", first_id="min(vec_id)")
    )
    with_counts = scratch_table(
        join_lookup(
            hashed.drop("vector"), link_counts, ["digest"], "left", "vec_id"
        ).drop("digest")
    )
    edges = (
        links.select("vec_id", "other")
        .union(with_counts.select("vec_id", "first_id"))
        .toDF("a", "b")
        .filter("a != b")
    )
    components = find_connected_components(edges.distinct()).toDF("vec_id", "lowest")
    return join_lookup(with_counts, components, ["vec_id"], "left", "n_links").select(
        "vec_id",
        *alias_exprs(
            n_links="nvl(n_links, 0)",
            component_id="nvl(lowest, vec_id)",
            kept="nvl(lowest = vec_id, true)",
        ),
    )


def drop_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    index: CellIndexConfig = CellIndexConfig(),
) -> DataFrame:
    """Drop near duplicates, keeping the original rows with the lowest id per :func:`group_similar_embeddings` group."""
    duplicate_ids = (
        group_similar_embeddings(embeddings, min_cosine, index)
        .filter("NOT kept")
        .select("vec_id")
        .distinct()
    )
    packed = embeddings.select("vec_id", struct("*").alias("whole"))
    return join_lookup(
        packed, duplicate_ids, ["vec_id"], "left_anti", "whole.embedding"
    ).select("whole.*")


def _fit_cells_on_sample(
    vectors: DataFrame, min_cosine: float, index: CellIndexConfig
) -> Cells:
    """Fit cells on a deterministic sample of the distinct ``vectors``."""
    n_vectors, dim = vectors.selectExpr(
        "count(DISTINCT digest.low)", "nvl(mode(size(vector), true), 1)"
    ).first()
    max_rows = max(4, index.max_values // dim)
    n_cells = min(math.ceil(n_vectors / index.cell_size), max_rows // 4)
    sample_size = min(n_cells * index.sample_per_cell, max_rows)
    candidates = vectors.filter(
        f"size(vector) = {dim} AND pmod(digest.low, {max(n_vectors, 1)}) < {sample_size}"
    )
    sample = (
        candidates.drop("vec_id")
        .distinct()
        .orderBy("digest")
        .limit(sample_size)
        .toArrow()
    )
    points = normalize_vectors(sample["vector"], dim) if len(sample) else np.eye(1, dim)
    return fit_cells(points, max(n_cells, 1), index.iterations, min_cosine)


def _assign_cells(
    vectors: DataFrame, cells: Cells, min_cosine: float, probes: int
) -> DataFrame:
    """Add each vector's nearest ``cells`` and its ``core``: the cell with a centroid within half the threshold angle.

    Vectors in the same core are guaranteed to be linked, so they need no pairwise comparison regardless of core size.
    """
    broadcast_cells, probes = broadcast_model(vectors.sparkSession, cells), min(
        probes, len(cells.centroids)
    )
    core_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dim = broadcast_cells.value.centroids.shape[1]
        for batch in batches:
            nearest, cosines = broadcast_cells.value.nearest(
                normalize_vectors(batch["vector"], dim), probes
            )
            non_core = (cosines[:, 0] < core_cosine) | (
                batch["vector"].value_lengths().to_numpy() != dim
            )
            cell_ids = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * probes, nearest.ravel()
            )
            yield batch.append_column("cells", cell_ids).append_column(
                "core", pa.array(nearest[:, 0], mask=non_core)
            )

    schema = vectors.selectExpr(
        "*", "CAST(NULL AS array<int>) AS cells", "CAST(NULL AS int) AS core"
    ).schema
    return vectors.mapInArrow(assign, schema)


def _get_implied_edges(indexed: DataFrame) -> DataFrame:
    """Return the links that need no comparison: those between exact duplicates or vectors in the same core."""
    cores = (
        indexed.filter("core IS NOT NULL")
        .groupBy("core")
        .agg(*alias_exprs(size="sum(copies)", other="min(vec_id)"))
    )
    return (
        join_lookup(indexed.drop("vector", "cells"), cores, ["core"], "left", "digest")
        .select(
            "digest",
            "vec_id",
            *alias_exprs(n_links="nvl(size, copies) - 1", other="nvl(other, vec_id)"),
        )
        .filter("n_links > 0")
    )


def _compare_in_cells(
    indexed: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Compare vectors within cells, returning each linked vector's link count and lowest connected id per tile."""
    members = indexed.withColumn("cell", explode("cells"))
    cell_sizes = (
        members.groupBy("cell", "core")
        .count()
        .groupBy("cell")
        .agg(
            *alias_exprs(
                n="sum(count)",
                largest="max(if(core IS NULL, NULL, struct(count, core)))",
            )
        )
        .select(
            "cell",
            *alias_exprs(
                main="nvl(largest.core, -1)",
                blocks=f"ceil((n - nvl(largest.count, 0)) / {block_rows})",
            ),
            *alias_exprs(core_blocks=f"ceil(nvl(largest.count, 0) / {block_rows})"),
        )
    )
    with_sizes = join_lookup(members, cell_sizes, ["cell"], "inner", "digest")
    tiles = assign_tiles(
        with_sizes, "digest", "blocks", "core <=> main", "core_blocks"
    ).drop("main", "blocks", "core_blocks")

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id")
        dims = pc.list_value_length(tile["vector"])
        results = [
            _compare_tile(tile.filter(pc.equal(dims, dim)), min_cosine)
            for dim in dims.unique()
        ]
        return pa.concat_tables(results)

    schema = indexed.selectExpr(
        "digest", "vec_id", "copies AS n_links", "vec_id AS other"
    ).schema
    return tiles.groupBy("cell", "tile").applyInArrow(compare, schema)


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare the vectors in a tile. They must have the same dimension and be sorted by id."""
    unit_vectors, (left, right) = normalize_vectors(
        tile["vector"], len(tile["vector"][0])
    ), get_tile_sides(tile)
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1)
    lower_cells = np.where(cells < tile["cell"][0].as_py(), cells, -1)
    cores = tile["core"].fill_null(-1).to_numpy()
    sides = tile["side"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    components = np.arange(len(tile))
    for start, cosines in iter_dot_product_batches(
        unit_vectors[left], unit_vectors[right]
    ):
        rows, columns = np.nonzero(cosines >= min_cosine)
        a, b = left[start + rows], right[columns]
        is_new_pair = ((a < b) | (sides[a] != 0)) & (
            (cores[a] != cores[b]) | (cores[a] < 0)
        )
        a, b = a[is_new_pair], b[is_new_pair]
        is_new_pair = ~(lower_cells[a][:, :, None] == cells[b][:, None, :]).any(
            axis=(1, 2)
        )
        a, b = a[is_new_pair], b[is_new_pair]
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        components = label_components(len(tile), components[a], components[b])[
            components
        ]
    output_columns = [
        tile["digest"],
        tile["vec_id"],
        n_links,
        tile["vec_id"].take(components),
    ]
    return pa.table(output_columns, ["digest", "vec_id", "n_links", "other"]).filter(
        n_links > 0
    )
