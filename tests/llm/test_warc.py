"""Tests for WARC archive round trips and corrupt record handling."""

import gzip
import io
import random
import re

import pytest

from heliofleet.llm import queries, warc
from heliofleet.llm.warc_format import compress_record, read_records, sha1_base32
from tests.compare import assert_same_rows, run_sql
from tests.helpers import collect_sorted
from tests.llm.corpus import table, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_resource_record(payload):
    return compress_record(
        {
            "WARC-Type": "resource",
            "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        },
        payload,
        6,
    )


def make_corrupted_record(old, new):
    return gzip.compress(
        gzip.decompress(make_resource_record(b"middle")).replace(old, new)
    )


def test_sample_page_records_match_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        queries.archived_pages(spark, data_dir),
        run_sql(queries.ARCHIVED_PAGES_SQL, data_dir),
    )


def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(
    spark, at_any_size, tmp_path
):
    warc_like_page = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_page = random.Random(1).randbytes(10**6).hex()
    pages = [
        (None, None, "x"),
        (-1, "http://a\r\nWARC-Type: forged", warc_like_page),
        (2, None, None),
        (3, "é", ""),
    ]
    pages += [
        (4, "u", long_page),
        (5, "u", "x"),
        (5, "u", "x"),
        *((page_id, "u", warc_like_page) for page_id in range(6, 40)),
    ]
    output_dir = str(tmp_path / "with blank")
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, pages), "payload", "original"
    )
    archives_df = warc.write_archives(pages_df.repartition(3), output_dir)
    records_df = warc.read_archives(spark, output_dir)

    assert sum(row.n_records for row in archives_df.collect()) == len(pages)
    assert collect_sorted(records_df, "page_id", "record_type", "refers_to", "error")[
        :8
    ] == [
        (None, "revisit", 5, None),
        *[
            (-1, "response", None, None),
            (2, "response", None, None),
            (3, "revisit", 2, None),
        ],
        *[(page_id, "response", None, None) for page_id in (4, 5, 5)],
        (6, "revisit", -1, None),
    ]
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    restored = collect_sorted(
        warc.resolve_revisits(records_df),
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert restored == [
        (page_id, payload, len(payload), sha1_base32(payload))
        for page_id, payload in payloads
    ]

    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in tmp_path.rglob("*")
        if path.is_file()
    )
    assert decompressed.count(warc_like_page.encode()) == 1
    assert set(re.findall(rb"WARC-Refers-To: (\S+)", decompressed)) < set(
        re.findall(rb"WARC-Record-ID: (\S+)", decompressed)
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, PAGES_SCHEMA, []), output_dir)


def test_empty_input_produces_no_archives(spark, tmp_path):
    assert (
        collect_sorted(
            warc.write_archives(table(spark, PAGES_SCHEMA, []), str(tmp_path))
        )
        == []
    )
    assert collect_sorted(warc.read_archives(spark, str(tmp_path))) == []


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (make_corrupted_record(b"middle", b"muddle"), "block digest does not match"),
        (
            make_corrupted_record(b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A"),
            "payload digest does not match",
        ),
        (
            make_corrupted_record(b"Length: 6", b"Length: 5"),
            "content length does not match the member",
        ),
        (
            make_corrupted_record(b"Length: 6", b"Length: 99999999999"),
            "content length does not match the member",
        ),
        (make_corrupted_record(b"Content-Length", b"Size"), "no content length"),
        (make_corrupted_record(b"WARC/1.1", b"HTTP/1.1"), "no WARC header"),
        (make_resource_record(b"middle")[:-8] + bytes(8), "corrupt gzip member"),
        (b"junk\x1f\x8b\x08" * 5000, "corrupt gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corrupt_record_and_continues(damaged, error):
    first = make_resource_record(bytes(10**6))
    last = make_resource_record(b"last")
    records = list(read_records(io.BytesIO(first + damaged + last)))
    assert [record.error for record in records] == [None, error, None]
    assert [record.offset for record in records] == [
        0,
        len(first),
        len(first + damaged),
    ]
    assert (records[0].payload, records[2].payload) == (bytes(10**6), b"last")


def test_reader_reports_truncated_archive():
    records = read_records(
        io.BytesIO(make_resource_record(b"whole") + make_resource_record(b"cut")[:-20])
    )
    assert [record.error for record in records] == [None, "truncated gzip member"]
