"""Train the main-text model on labelled pages and apply it to a crawl."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64

from heliofleet.llm.batches import (
    matrix_to_binary,
    binary_to_matrix,
    sizes_to_offsets,
    apply_text_udf,
    iter_row_chunks,
    broadcast_model,
    sanitize_text,
)
from heliofleet.llm.maintext.dom import KIND, parse_pages
from heliofleet.llm.maintext.features import compute_node_features
from heliofleet.llm.maintext.layouts import labelled_page
from heliofleet.llm.maintext.tree_model import TreeModel, fit_tree_model


def generate_synthetic_pages(spark: SparkSession, n_pages: int = 800) -> DataFrame:
    """Generate labelled ``html`` in varied layouts, to train on alone or together with hand-labelled pages."""

    def generate_html(seeds: pa.Array) -> pa.Array:
        return pa.array(map(labelled_page, seeds.to_pylist()), pa.string())

    return spark.range(n_pages).select(
        arrow_udf(generate_html, "string")("id").alias("html")
    )


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 2000,
    max_nodes: int = 200_000,
    penalty: float = 0.5,
    steps: int = 80,
) -> TreeModel:
    """Fit the potentials to pages whose ``html`` marks the article with ``data-label="content"``.

    Any other ``data-label`` takes a part out again, and an element counts as content if it holds some. Null pages teach
    nothing, and no pages raise ``ValueError``.

    Args:
        max_pages: The most pages to learn from, chosen by a hash of their markup.
        max_nodes: The most of their nodes to learn from, which bounds what is collected at 600 bytes each.
    """

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches, "html"):
            trees = parse_pages(chunk["html"].to_pylist())
            content_offsets = sizes_to_offsets(trees.label * trees.n_chars)
            nodes = np.arange(len(trees.parent))
            yield pa.record_batch(
                {
                    "features": matrix_to_binary(compute_node_features(trees)),
                    "up": np.where(trees.parent < 0, 0, nodes - trees.parent),
                    "depth": trees.depth,
                    "state": np.sign(
                        content_offsets[trees.end] - content_offsets[nodes]
                    ),
                }
            )

    sample = (
        labelled_pages.select(sanitize_text("html").alias("html"))
        .orderBy(xxhash64("html"))
        .limit(max_pages)
    )
    nodes = (
        sample.mapInArrow(featurize, "features binary, up long, depth long, state long")
        .limit(max_nodes)
        .toArrow()
    )
    if not len(nodes):
        raise ValueError("There are no labelled pages to learn from.")
    parent_offset, depth, states = (
        nodes[name].to_numpy() for name in ("up", "depth", "state")
    )
    parent = np.where(
        parent_offset > 0, np.arange(len(parent_offset)) - parent_offset, -1
    )
    return fit_tree_model(
        binary_to_matrix(nodes["features"], np.float32),
        parent,
        depth,
        states,
        penalty,
        steps,
    )


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``text`` with the text runs of each full ``html`` whose content probability exceeds ``threshold``.

    Character references are decoded, whitespace is collapsed, and the runs are joined in document order by single
    spaces. Null, empty and textless pages yield an empty string; malformed, truncated and deeply nested markup is
    parsed on a best-effort basis. All rows and all other columns are preserved. Does not shuffle.
    """
    model_bc = broadcast_model(pages.sparkSession, model)
    return pages.withColumn(
        "text",
        apply_text_udf(
            lambda html: extract_main_text_batch(html, model_bc.value, threshold),
            "html",
            "string",
        ),
    )


def extract_main_text_batch(
    pages: pa.Array, model: TreeModel, threshold: float = 0.5
) -> pa.Array:
    """Extract the main text from an Arrow array of pages; see :func:`extract_main_text`."""
    trees = parse_pages(pages.to_pylist())
    marginals = model.content_marginals(
        compute_node_features(trees), trees.parent, trees.depth
    )
    content_nodes = np.flatnonzero(
        (trees.kind == KIND["text"]) & (marginals > threshold)
    )
    nodes_by_page = np.split(
        content_nodes,
        np.searchsorted(content_nodes, np.flatnonzero(trees.parent < 0)[1:]),
    )
    return pa.array(
        [
            " ".join([trees.texts[node] for node in nodes.tolist()])
            for nodes in nodes_by_page
        ],
        pa.string(),
    )
