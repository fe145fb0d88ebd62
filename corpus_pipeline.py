"""From raw documents to packed training sequences: toxicity, language, near duplicates, packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` contains
``documents.parquet`` and ``labels.parquet``. Filters return rows of ``docs`` unchanged, including any extra columns.
Texts are evaluated in full, identical texts are classified the same way, and empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py CORPUS OUTPUT`` writes one row per sequence to a new directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from heliofleet import build_session
from heliofleet.llm import language, near_duplicates, packing, toxicity
from heliofleet.llm.queries import (
    PACKING_TOKENIZER,
    TOXICITY_THRESHOLD,
    read_table,
    resolve_tokenizer_path,
)
from heliofleet.scaling.checkpoints import scratch_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null and empty texts are non-toxic."""
    model = toxicity.train_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model, TOXICITY_THRESHOLD)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language in ``docs`` with at least 50% probability.

    Gibberish and unknown languages are also dropped, as they score far below real texts in the most likely language.
    Rows are classified by their text, so a row with a null or incorrect ``lang`` may be kept.
    """
    return language.filter_by_language(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id in each near-duplicate cluster.

    Documents are linked at 80% similarity of their five-word shingles. Rows with no words or no id are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and sequence positions. Null text is treated as empty."""
    return packing.pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("minhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.corpus)).write.parquet(
        args.output
    )
