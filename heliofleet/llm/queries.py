"""Corpus operators exposed as ``(spark, data_dir)`` query functions over full tables.

``data_dir`` contains the tables as ``<name>.parquet``. Queries that can be expressed in SQL have a DuckDB reference
statement next to the function, and the tests compare the two results.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from heliofleet.llm import (
    embeddings,
    language,
    near_duplicates,
    packing,
    toxicity,
    warc,
)
from heliofleet.llm.batches import configure_arrow_batch_size
from heliofleet.llm.maintext import extraction
from heliofleet.llm.pieces import coding
from heliofleet.llm.pieces.vocabulary import read_vocabulary
from heliofleet.scaling.checkpoints import create_scratch_folder

TOXICITY_THRESHOLD = 0.3
PACKING_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table after configuring the session's Arrow batch size for long texts."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {file_name}.")
    return os.path.join(folder, file_name)


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (SELECT *, sha1(payload) AS hex, min(page_id) OVER (PARTITION BY payload) AS original FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (CAST('0x' || substr(hex, 1 + place // 4 * 5, 5) AS BIGINT) >> (15 - place % 4 * 5)) % 32]
        FOR place IN range(32)], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to,
    CAST(NULL AS VARCHAR) AS error
FROM ranked
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back each record's metadata."""
    folder = create_scratch_folder(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    model = extraction.train_extractor(extraction.generate_synthetic_pages(spark))
    pages = extraction.extract_main_text(read_table(spark, data_dir, "pages"), model)
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = language.train_language_model(documents.filter("NOT held_out"))
    return language.identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list its nearest examples, holding a quarter of the labels out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = toxicity.train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, following) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS following FROM worded)
    WHERE following IS NOT NULL OR n = 1),
sizes AS (SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose word bigrams have a Jaccard similarity of at least 0.8."""
    config = near_duplicates.NearDuplicateConfig(shingle_words=2)
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents"), config
    )


SIMILAR_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.vec_id != y.vec_id
    WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.95 END),
reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reach JOIN links ON a = other)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.95, its group, and whether it represents the group."""
    return embeddings.group_similar_embeddings(
        read_table(spark, data_dir, "embeddings")
    )


def document_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to the original text."""
    vocabulary = read_vocabulary(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    encoded = coding.encode_and_verify(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return encoded.selectExpr(
        "doc_id", "CAST(size(ids) AS BIGINT) AS n_tokens", "ids", "round_trip"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    documents = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, packing.estimate_num_shards(documents))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
