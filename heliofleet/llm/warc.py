"""Write web pages to WARC archives with payload deduplication, and read archives back as DataFrames.

Executors stream the files through PyArrow filesystems, so memory use depends on record size, not archive size.
"""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from heliofleet.functions.columns import alias_exprs
from heliofleet.llm.warc_format import (
    Record,
    encode_headers,
    compress_record,
    read_records,
    sha1_base32,
)
from heliofleet.scaling.checkpoints import checkpoint
from heliofleet.scaling.joins import join_lookup
from heliofleet.sources.filesystem import exists, make_folder

# The WARC 1.1 profile for a record that references an earlier one with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "content_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_BATCH_BYTES = 2**23


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write a record for every row of ``pages``, one archive per task; return each ``archive`` and its ``n_records``.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the lowest ``page_id`` is a response and the others are revisits. Rows tied for the lowest
    id are all responses, and null ids sort last. A null id or ``url`` omits that header, and other columns are ignored.

    An archive becomes visible only once complete, and a retried task reuses the same file name, so retries never
    create duplicates. ``folder`` must not already contain archives. Empty input produces no archives.
    """
    spark = pages.sparkSession
    if exists(spark, f"{folder}/*.warc.gz"):
        raise FileExistsError(f"{folder} already holds archives.")
    folder_uri = make_folder(spark, folder).rstrip("/")
    timestamp = (date or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        (filesystem, root), name = (
            _resolve_filesystem(folder_uri),
            f"part-{TaskContext.get().partitionId():06d}.warc.gz",
        )
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        n_records = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            for n_records, row in enumerate(chain([first_row], rows), 1):
                stream.write(
                    compress_record(
                        *_build_page_record(
                            **row, stamp=timestamp, place=f"{name}#{n_records}"
                        ),
                        level,
                    )
                )
        filesystem.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            {"archive": [f"{folder_uri}/{name}"], "n_records": [n_records]}
        )

    payloads = pages.selectExpr(
        "CAST(page_id AS BIGINT)", "url", "CAST(nvl(html, '') AS BINARY) AS payload"
    )
    # Deduplicate on SHA-256: SHA-1 collisions can be forged, so SHA-1 is only used to label payloads.
    keyed = payloads.withColumn("key", unhex(sha2("payload", 256)))
    duplicates = (
        keyed.where(length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(*alias_exprs(original="min(page_id)", n="count(*)"))
        .where("n > 1")
    )
    records = join_lookup(
        keyed, duplicates.drop("n"), ["key"], "left", "page_id, url"
    ).drop("key")
    return checkpoint(
        records.mapInArrow(write_partition, "archive string, n_records bigint")
    )


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read every ``.warc.gz`` file at a path or glob as :data:`RECORD_SCHEMA` rows. One task reads each file in full.

    Lengths and digests are verified; a corrupt record yields a row with an ``error``, and the rest of its file is still
    read. A revisit has the ``payload_bytes`` and ``payload_digest`` of the original record, but no ``payload``.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for archive in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            filesystem, path = _resolve_filesystem(archive)
            with filesystem.open_input_file(path) as stream:
                for record in read_records(io.BufferedReader(stream, 2**22)):
                    rows.append(_record_to_row(archive, record))
                    n_bytes += 1024 + len(record.payload or b"")
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(location)
    )
    return files.selectExpr("_metadata.file_path AS path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload`` from a valid response with the same digest, if one exists."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload")
    responses = records.where("record_type = 'response' AND error IS NULL")
    referenced = join_lookup(
        responses,
        revisits.select("payload_digest").distinct(),
        ["payload_digest"],
        "left_semi",
        "offset",
    )
    payloads = referenced.groupBy("payload_digest").agg(
        *alias_exprs(payload="first(payload)")
    )
    return records.where(~is_revisit).unionByName(
        join_lookup(revisits, payloads, ["payload_digest"], "left", "offset")
    )


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
    stamp: str,
    place: str,
) -> tuple[dict[str, object], bytes]:
    digest = sha1_base32(payload)
    http_headers = encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    is_original = original is not None and original == page_id
    headers = {
        "WARC-Type": "response",
        # Revisits in other archives must be able to derive the record id of their original.
        "WARC-Record-ID": _make_record_id(
            stamp, digest, original if is_original else place
        ),
        "WARC-Date": stamp,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original is None or is_original:
        return headers, http_headers + payload
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(stamp, digest, original),
        "WARC-Refers-To-Date": stamp,
        "Refers-To-Page-ID": original,
    }
    return headers | revisit_headers, http_headers


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, repr(parts)).urn}>"


def _record_to_row(archive: str, record: Record) -> dict[str, object]:
    get_header = record.headers.get
    get_http_header = record.http_headers.get
    return {
        "archive": archive,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "page_id": _parse_int64(get_header("page-id")),
        "refers_to": _parse_int64(get_header("refers-to-page-id")),
        "content_type": get_http_header("content-type", get_header("content-type")),
        "payload_digest": get_header("warc-payload-digest", "").rpartition(":")[2]
        or None,
        "payload_bytes": (
            _parse_int64(get_http_header("content-length"))
            if record.payload is None
            else len(record.payload)
        ),
        "payload": record.payload,
        "error": record.error,
    }


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
