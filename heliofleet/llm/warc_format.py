"""Encode and sequentially read WARC 1.1 records, with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

READ_BYTES = 2**14
MAX_HEADER_BYTES = 2**24

_GZIP_WINDOW = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


@dataclass
class Record:
    """A WARC record at ``offset`` in an archive. Header names are lowercase; ``error`` describes the first error."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def sha1_base32(data: bytes) -> str:
    """Return the SHA-1 digest in Base32, the usual WARC encoding, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_headers(first_line: str, headers: dict[str, object]) -> bytes:
    """Encode a header block and its trailing blank line, omitting null values and percent-encoding line breaks."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    escaped_lines = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return "\r\n".join([first_line, *escaped_lines]).encode() + _BLANK_LINE


def compress_record(headers: dict[str, object], block: bytes, level: int) -> bytes:
    """Return a gzip-compressed record, adding the block digest and content length headers."""
    block_headers = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    return zlib.compress(
        encode_headers("WARC/1.1", headers | block_headers) + block + _BLANK_LINE,
        level,
        _GZIP_WINDOW,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield every record from a seekable stream, holding one record in memory at a time.

    A corrupt section yields one record with ``error`` set, and reading resumes at the next member containing a record.
    A record with a digest mismatch is returned in full, with ``error`` set.
    """
    offset, pending, resyncing = 0, b"", False
    while pending or (pending := stream.read(READ_BYTES)):
        reader = _GzipMemberReader(stream, pending)
        record = Record(offset)
        try:
            _populate_record(record, reader)
        except (zlib.error, ValueError) as exc:
            record.error = (
                "corrupt gzip member" if isinstance(exc, zlib.error) else str(exc)
            )
            if record.headers or not resyncing:
                yield record
            offset, pending, resyncing = _seek_member(stream, offset + 1), b"", True
        else:
            yield record
            pending, resyncing = reader.inflater.unused_data, False
            offset += reader.n_fed - len(pending)


class _GzipMemberReader:
    """Decompress a single gzip member incrementally, on demand."""

    def __init__(self, stream: BinaryIO, compressed: bytes) -> None:
        self.stream = stream
        self.compressed = compressed
        self.n_fed = len(compressed)
        self.inflater = zlib.decompressobj(_GZIP_WINDOW)
        self.content = bytearray()

    def inflate(self) -> bool:
        """Append the next decompressed chunk to ``content``. Return False at the end of the member."""
        if self.inflater.eof:
            return False
        chunk = self.compressed or self.stream.read(READ_BYTES)
        self.n_fed += 0 if self.compressed else len(chunk)
        decompressed = self.inflater.decompress(chunk, 4 * READ_BYTES)
        if not (chunk or decompressed or self.inflater.eof):
            raise ValueError("truncated gzip member")
        self.content += decompressed
        self.compressed = self.inflater.unconsumed_tail
        return True


def _populate_record(record: Record, reader: _GzipMemberReader) -> None:
    content = reader.content
    while (header_end := content.find(_BLANK_LINE)) < 0:
        if len(content) > MAX_HEADER_BYTES or not reader.inflate():
            raise ValueError("no WARC header")
    if not content.startswith(b"WARC/"):
        raise ValueError("no WARC header")
    record.headers = headers = _parse_headers(content[:header_end])
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(headers["content-length"])
    while len(content) <= block_end + len(_BLANK_LINE) and reader.inflate():
        pass
    if content[block_end:] != _BLANK_LINE:
        raise ValueError("content length does not match the member")

    record.payload = block = bytes(memoryview(content)[block_start:block_end])
    if headers.get("content-type", "").startswith("application/http"):
        http_header_block, _, record.payload = block.partition(_BLANK_LINE)
        record.http_headers = _parse_headers(http_header_block)
    if not _verify_digest(headers.get("warc-block-digest"), block):
        record.error = "block digest does not match"
    elif headers.get("warc-type") == "revisit":
        record.payload = None
    elif not _verify_digest(headers.get("warc-payload-digest"), record.payload):
        record.error = "payload digest does not match"


def _parse_headers(block: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", block.decode(errors="replace")).split("\r\n")[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _verify_digest(digest_header: str | None, data: bytes) -> bool:
    """Return whether an ``algorithm:digest`` header value, in Base32 or hex, is absent or matches ``data``."""
    if digest_header is None:
        return True
    algorithm, _, expected = digest_header.replace("-", "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    return expected.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )


def _seek_member(stream: BinaryIO, offset: int) -> int:
    """Seek to the first gzip magic number at or after ``offset``, or to EOF, and return the new position."""
    while True:
        stream.seek(offset)
        data = stream.read(READ_BYTES)
        magic_index = data.find(_GZIP_MAGIC)
        if magic_index >= 0 or len(data) < len(_GZIP_MAGIC):
            return stream.seek(
                offset + (magic_index if magic_index >= 0 else len(data))
            )
        offset += len(data) - len(_GZIP_MAGIC) + 1
