"""Naive pure-Python reference implementation of the delivery ingestion rules, used to verify the Spark jobs."""

import io
import re
import zipfile
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import cache

import pyarrow.parquet as pq

from forecourt.functions.csv_fields import MISSING_TOKENS
from forecourt.schemas import AUDIT_COLUMNS, DECLARED_TABLES


def parse_csv(text):
    """Parse CSV text into records, one character at a time."""
    records = []
    fields = []
    value = []
    in_quotes = False
    at_field_start = True
    position = 0
    while position < len(text):
        character = text[position]
        pair = text[position : position + 2]
        position += 1
        if in_quotes:
            if pair == '""':
                position += 1
            in_quotes = character != '"' or pair == '""'
            value += character if in_quotes else ""
        elif character == "\n" or pair == "\r\n":
            position += pair == "\r\n"
            if fields or not at_field_start:
                records.append([*fields, "".join(value)])
            fields, value, at_field_start = [], [], True
        elif character == ",":
            fields = [*fields, "".join(value)]
            value = []
            at_field_start = True
        else:
            in_quotes = at_field_start and character == '"'
            value += "" if in_quotes else character
            at_field_start = False
    if in_quotes:
        raise ValueError("unclosed quote")
    return (
        [*records, [*fields, "".join(value)]]
        if fields or not at_field_start
        else records
    )


def convert(text, data_type):
    """Cast a CSV field to the given data type, raising ValueError if it is invalid."""
    shape = re.sub("[0-9]", "9", text)
    if data_type == "string":
        return text
    if (
        data_type == "bigint"
        and re.fullmatch("[-+]?9+", shape)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    if data_type == "double" and re.fullmatch(r"[-+]?9+(\.9+)?([eE][-+]?9+)?", shape):
        return float(text)
    if data_type == "date" and shape == "9999-99-99":
        return date.fromisoformat(text)
    if (
        data_type == "timestamp_ntz"
        and shape in ("9999-99-99", "9999-99-99 99:99:99")
        and text[11:13] != "24"
    ):
        return datetime.fromisoformat(text)
    if data_type == "boolean" and text.lower() in ("true", "false"):
        return text.lower() == "true"
    raise ValueError(text)


def fits(text, data_type):
    try:
        convert(text, data_type)
    except ValueError:
        return False
    return True


@dataclass
class Member:
    last_modified: datetime
    object_key: str
    member_no: int
    table: str | None = None
    content: bytes | None = None
    malformed: bool = True
    header: list = field(default_factory=list)
    records: list = field(default_factory=list)

    @property
    def key(self):
        return self.object_key, self.member_no

    @property
    def drift(self):
        schema = DECLARED_TABLES.get(self.table)
        if self.malformed or schema is None:
            return []
        problems = [(name, "absent", 0) for name in schema if name not in self.header]
        for name in self.header:
            if name not in schema:
                problems.append((name, "unexpected", 0))
            elif n_invalid := sum(
                name in record and not fits(record[name], schema[name])
                for record in self.records
            ):
                problems.append((name, "bad_value", n_invalid))
        return problems

    @property
    def sound(self):
        return not self.malformed and all(
            problem == "absent" for _, problem, _ in self.drift
        )

    @property
    def kept(self):
        return (
            [record for record in self.records if len(record) == len(self.header)]
            if self.sound
            else []
        )

    def read(self, archive, entry):
        """Parse the archive entry into records, each a dict of its non-missing fields."""
        try:
            self.content = archive.read(entry)
            header, *rows = parse_csv(
                self.content.decode("utf-8").removeprefix("\ufeff")
            )
        except (zipfile.BadZipFile, ValueError):
            return self
        valid_names = set(header) - {"", *AUDIT_COLUMNS}
        self.malformed = len(valid_names) < len(header) or any(
            len(row) > len(header) for row in rows
        )
        self.header = header
        self.records = [
            {
                name: text
                for name, text in zip(header, row)
                if text not in MISSING_TOKENS
            }
            for row in rows
        ]
        return self


@dataclass
class Deliveries:
    archives: list
    entries: list
    members: list

    def of(self, table):
        return [member for member in self.members if member.table == table]

    @property
    def loaded_tables(self):
        return {member.table for member in self.members if member.sound}

    def kept(self, table):
        return [record for member in self.of(table) for record in member.kept]

    def columns(self, table):
        if table in DECLARED_TABLES:
            return DECLARED_TABLES[table]
        columns, valid_records = {}, self.kept(table)
        for name in {
            name for member in self.of(table) if member.sound for name in member.header
        }:
            values = [record[name] for record in valid_records if name in record]
            dtypes = ("bigint", "double", "boolean") if values else ()
            columns[name] = next(
                (
                    dtype
                    for dtype in dtypes
                    if all(fits(text, dtype) for text in values)
                ),
                "string",
            )
        return columns

    def typed(self, table):
        columns = self.columns(table)
        return [typed_row(record, columns) for record in self.kept(table)]


def typed_row(record, columns):
    return tuple(
        convert(record[name], dtype) if name in record else None
        for name, dtype in columns.items()
    )


@cache
def read_deliveries(folder, table="landing_objects", before=datetime.max):
    """Read a folder's landing objects. Members are in arrival order; an unreadable archive is recorded as member 0."""
    objects = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    deliveries = Deliveries([], [], [])
    for last_modified, key, content in sorted(
        (o["last_modified"], o["object_key"], o["content"]) for o in objects
    ):
        if not key.endswith(".zip") or last_modified >= before:
            continue
        deliveries.archives.append(key)
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            deliveries.members.append(Member(last_modified, key, 0))
            continue
        for member_no, entry in enumerate(archive.infolist(), start=1):
            table = (
                "".join(entry.filename.split(".csv"))
                if entry.filename[-4:] == ".csv"
                else None
            )
            deliveries.entries.append(
                (key, member_no, entry.filename, entry.file_size, table)
            )
            if table is not None:
                deliveries.members.append(
                    Member(last_modified, key, member_no, table).read(archive, entry)
                )
    return deliveries
