"""Compress and parse WARC 1.1 records (ISO 28500). This code runs on executors."""

import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    dict.fromkeys(
        [
            "file",
            "record_id",
            "record_type",
            "target_uri",
            "date",
            "refers_to",
            "headers",
        ],
        pa.string(),
    )
    | {
        "concurrent_to": pa.list_(pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_FEED_BYTES = 4096
_RECORDS_PER_BATCH = 512
_FIELD_PATTERN = re.compile(r"^([^:\r\n]+):[ \t]*(.*)\r$", re.MULTILINE)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def compress_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the record in each binary column as a separate gzip member, so readers can seek to any record.

    Each row's members are concatenated and the final zero byte is dropped, because the text writer restores it as
    its mandatory line separator. That byte is the most significant byte of the gzip size field, so if a very large
    record makes it nonzero, an empty member is appended first.
    """

    def compress_row(records: tuple[bytes, ...]) -> bytes:
        compressed = b"".join(
            zlib.compress(record, 1, _GZIP_WBITS) for record in records
        )
        return (
            compressed + zlib.compress(b"", 1, _GZIP_WBITS)
            if compressed[-1]
            else compressed
        )[:-1]

    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            columns = [
                column.to_pylist()
                for column in batch.slice(start, _RECORDS_PER_BATCH).columns
            ]
            yield pa.record_batch(
                {"members": pa.array(map(compress_row, zip(*columns)), pa.binary())}
            )


def parse_files(
    batches: Iterable[pa.RecordBatch], with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    """Parse WARC files, given as (path, content) rows, into rows of ``RECORD_SCHEMA``."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            records = _parse_records_or_error(
                path, memoryview(content.as_buffer()).cast("B"), with_payloads
            )
            while rows := list(islice(records, _RECORDS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _parse_records_or_error(
    path: str, content: memoryview, with_payloads: bool
) -> Iterator[dict]:
    stream = (
        io.BufferedReader(_MultiMemberGzipReader(content))
        if content[:2] == b"\x1f\x8b"
        else io.BytesIO(content)
    )
    try:
        for line in stream:
            if line.strip():
                yield _parse_record(line, stream, with_payloads) | {"file": path}
    except (ValueError, zlib.error) as error:
        yield {"file": path, "fault": str(error)}


def _parse_record(
    version_line: bytes, stream: io.BufferedIOBase, with_payload: bool
) -> dict:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("a record doesn't start with a WARC version")
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    field_pairs = _FIELD_PATTERN.findall(
        _LINE_FOLD_PATTERN.sub(" ", b"".join(lines).decode(errors="replace"))
    )
    fields = {name.lower(): value.rstrip() for name, value in field_pairs}
    length = int(fields.get("content-length", -1))
    if not 0 <= length < 2**31 or len(block := stream.read(length)) < length:
        raise ValueError(
            "a record is cut off, or its Content-Length is missing or wrong"
        )
    headers, payload = _split_block(block, fields.get("content-type", "").lower())
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "concurrent_to": [
            value.rstrip()
            for name, value in field_pairs
            if name.lower() == "warc-concurrent-to"
        ],
        "headers": headers.decode(errors="replace"),
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload if with_payload else None,
    }


def _split_block(block: bytes, content_type: str) -> tuple[bytes, bytes]:
    """Split a record's content block into its headers (HTTP headers or named fields) and payload."""
    if content_type.startswith("application/http"):
        separator = _BLANK_LINE_PATTERN.search(block)
        return (
            (block[: separator.start()], block[separator.end() :])
            if separator
            else (block, b"")
        )
    return (
        (block, b"")
        if content_type.startswith("application/warc-fields")
        else (b"", block)
    )


class _MultiMemberGzipReader(io.RawIOBase):
    """Reader for concatenated gzip members. Uses small chunks because zlib copies all input past a member's end."""

    def __init__(self, content: memoryview):
        self._content = content
        self._position = 0
        self._member = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while self._member or self._position < len(self._content):
            decompressor = self._member or zlib.decompressobj(_GZIP_WBITS)
            chunk = self._content[self._position : self._position + _FEED_BYTES]
            data = decompressor.decompress(chunk, len(buffer))
            self._position += len(chunk) - len(
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._member = None if decompressor.eof else decompressor
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not chunk and not decompressor.eof:
                raise ValueError("the last gzip member is cut off")
        return 0
