"""Executor-side helpers for listing and reading ZIP archives, which Spark does not support natively.

This module is shipped to the executors with the job, so it must not import the rest of the package.
"""

import hashlib
import io
import lzma
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC
from typing import BinaryIO, TextIO
from urllib.parse import quote
from zipfile import BadZipFile, ZipExtFile, ZipFile, ZipInfo

import pyarrow as pa
from pyarrow import fs

TableFilter = Callable[[str], bool]
"""Predicate that selects archive members by table name."""

# Keep blocks small because Spark's Parquet reader holds several thousand rows in memory at once.
BLOCK_CHARS = 8 * 1024
_ROWS_PER_BATCH = 512
_BYTES_PER_BATCH = 16 * 1024 * 1024
_FETCH_BYTES = 1024 * 1024

# Fixed-size part of the ZIP local file header, which ends with the file name and extra field lengths.
_LOCAL_HEADER = "<26xHH"

# Exceptions the standard library raises for corrupt, encrypted or undecodable content.
_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)

_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_ALL_QUOTES_CLOSED = re.compile(rf"{_FIELD}(?:,{_FIELD})*+")


def flat_map(
    batches: Iterable[pa.RecordBatch],
    read: Callable[[dict], Iterable[dict]],
    schema: pa.Schema,
    s3_options: dict,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per result of ``read``, merged with its input row. Rows with a fault bypass ``read``."""
    rows, buffered_bytes = [], 0
    for batch in batches:
        for row_index in range(len(batch)):
            [input_row] = batch.slice(row_index, 1).to_pylist()
            for updates in (
                [{}]
                if input_row.get("fault")
                else read(input_row | {"s3_options": s3_options})
            ):
                rows.append(input_row | {"content": None} | updates)
                buffered_bytes += len(updates.get("content") or b"")
                if len(rows) == _ROWS_PER_BATCH or buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def folder_entries(folder: dict, recursive: bool) -> Iterator[dict]:
    """List a folder's files and subfolders, regardless of name or size. Folder keys end in '/'."""
    file_system, path = open_file_system(folder["location"], folder["s3_options"])
    for entry in file_system.get_file_info(fs.FileSelector(path, recursive=recursive)):
        relative_path = entry.path[len(path) + 1 :]
        key = folder["object_key"] + relative_path
        location = f"{folder['location']}/{relative_path}"
        if entry.is_file:
            modified_at = entry.mtime.astimezone(UTC).replace(tzinfo=None)
            yield {
                "object_key": key,
                "last_modified": modified_at,
                "size_bytes": entry.size,
                "location": location,
            }
        elif entry.type == fs.FileType.Directory:
            yield {"object_key": f"{key}/", "location": location}


def entries(archive: dict) -> Iterator[dict]:
    """List every entry in the archive's central directory without decompressing any data."""

    def describe_entry(zip_file: ZipFile, entry: ZipInfo) -> dict:
        return {"entry_name": entry.orig_filename, "size_bytes": entry.file_size}

    with _open_archive(archive) as source:
        yield from _map_entries(source, lambda table: True, describe_entry)


def packed_members(archive: dict, wanted: TableFilter | None = None) -> Iterator[dict]:
    """Yield each CSV member's metadata and compressed bytes or file offset, so it can be decompressed independently."""

    def extract_member(zip_file: ZipFile, entry: ZipInfo) -> dict:
        # Opening a member validates its header and rejects encrypted or overlapping entries.
        zip_file.open(entry).close()
        source.seek(entry.header_offset)
        field_lengths = struct.unpack(
            _LOCAL_HEADER, source.read(struct.calcsize(_LOCAL_HEADER))
        )
        start = source.tell() + sum(field_lengths)
        length = entry.compress_size
        metadata = {
            "method": entry.compress_type,
            "crc": entry.CRC,
            "size": entry.file_size,
            "length": length,
        }
        if max(metadata.values()) >= 2**63:
            raise BadZipFile("the directory gives an impossible size")
        if archive.get("location"):
            return metadata | {"start": start}
        return metadata | {
            "start": 0,
            "content": archive["content"][start : start + length],
        }

    with _open_archive(archive) as source:
        yield from _map_entries(
            source,
            lambda name: name is not None and (not wanted or wanted(name)),
            extract_member,
        )


def digests(member: dict) -> Iterator[dict]:
    """Compute the SHA-256 digest and size of a member's decompressed content."""
    with _open_member(member) as stream:
        try:
            yield {
                "digest": hashlib.file_digest(stream, "sha256").digest(),
                "size_bytes": stream.tell(),
            }
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield _fault_record("malformed", error)


def blocks(member: dict) -> Iterator[dict]:
    """Split a member into blocks of complete records that downstream tasks can parse.

    The member is streamed, so corruption may surface after some blocks have been emitted. A fault row then follows.
    """
    with _open_member(member) as stream:
        try:
            yield from _split_into_blocks(
                io.TextIOWrapper(stream, encoding="utf-8-sig", newline="\n")
            )
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield _fault_record("malformed", error)


def open_file_system(location: str, s3_options: dict) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if s3_match := re.fullmatch("(?s)s3[an]?://(.*)", location):
        skip_region_lookup = "region" in s3_options or "endpoint_override" in s3_options
        region = (
            {}
            if skip_region_lookup
            else {"region": fs.resolve_s3_region(s3_match[1].partition("/")[0])}
        )
        return fs.S3FileSystem(**s3_options, **region), s3_match[1]
    return fs.FileSystem.from_uri(quote(location, safe="/:@"))


def table_name(entry_name: str) -> str | None:
    """Return an entry's target table name, or None if it isn't a CSV file."""
    return entry_name.replace(".csv", "") if entry_name.endswith(".csv") else None


class StorageReadError(Exception):
    """A storage read failed. Fails the task so that Spark retries it, instead of marking the archive as corrupt."""


class _StoredFile(io.BufferedReader):
    """Buffered reader that reads an archive directly from storage."""

    def __init__(self, location: str, s3_options: dict):
        file_system, path = open_file_system(location, s3_options)
        super().__init__(file_system.open_input_file(path), _FETCH_BYTES)

    def read(self, size: int = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise StorageReadError(str(error)) from error


def _open_archive(row: dict) -> BinaryIO:
    return (
        _StoredFile(row["location"], row["s3_options"])
        if row.get("location")
        else io.BytesIO(row["content"])
    )


def _map_entries(
    source: BinaryIO,
    wanted: Callable[[str | None], bool],
    read: Callable[[ZipFile, ZipInfo], dict],
) -> Iterator[dict]:
    """Yield a row per entry that passes the table filter, or a fault row for member 0 if the archive is unreadable."""
    try:
        archive = ZipFile(source)
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"member_no": 0} | _fault_record("unreadable", error)
        return
    for member_no, entry in enumerate(archive.infolist(), start=1):
        if wanted(table := table_name(entry.orig_filename)):
            try:
                result = read(archive, entry)
            except _CORRUPT_ARCHIVE_ERRORS as error:
                result = _fault_record("malformed", error)
            yield {"member_no": member_no, "table_name": table} | result


@contextmanager
def _open_member(member: dict) -> Iterator[BinaryIO]:
    entry = ZipInfo(f"{member['table_name']}.csv")
    entry.compress_type, entry.CRC = member["method"], member["crc"]
    entry.compress_size, entry.file_size = member["length"], member["size"]
    with _open_archive(member) as source:
        source.seek(member["start"])
        yield ZipExtFile(source, "r", entry)


def _fault_record(kind: str, error: Exception) -> dict:
    return {"fault": f"{kind}: {str(error) or type(error).__name__}"}


def _split_into_blocks(text: TextIO) -> Iterator[dict]:
    """Yield blocks of complete records, stripping line terminators and skipping empty lines."""
    header, next_record_no = None, 1
    while chunk := text.read(BLOCK_CHARS) + text.readline():
        raw_records = (
            _read_quoted_records(chunk, text)
            if '"' in chunk
            else chunk.replace("\r\n", "\n").split("\n")
        )
        if records := list(filter(None, raw_records)):
            header = header or records.pop(0)
            yield {
                "header": header,
                "first_record_no": next_record_no,
                "records": records,
            }
            next_record_no += len(records)
    if header is None:
        raise ValueError("there is no header")


def _read_quoted_records(chunk: str, stream: TextIO) -> Iterator[str]:
    """Yield the records that start in ``chunk``. A quoted line break may extend the last one into ``stream``."""
    buffer = io.StringIO(chunk, newline="\n")
    for line in buffer:
        record_lines = [line]
        while not _ALL_QUOTES_CLOSED.fullmatch(line):
            record_lines.append(buffer.readline() or stream.readline())
            if not record_lines[-1]:
                raise ValueError("a quote is never closed")
            # A continuation line starts inside a quoted field.
            line = '"' + record_lines[-1]
        record = "".join(record_lines)
        yield record[:-2] if record.endswith("\r\n") else record.removesuffix("\n")
