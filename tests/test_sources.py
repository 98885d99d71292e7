"""Tests for archive reading, CSV parsing, and table storage."""

import os
import random
import re
import zipfile
from datetime import UTC, datetime
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forecourt.functions.csv_fields import TYPE_PATTERNS, fits, split_fields
from forecourt.sources import unzip
from forecourt.sources.archives import compute_member_digests, read_text_blocks
from forecourt.sources.deliveries import read_zipped_csv
from forecourt.sources.landing import (
    build_manifest,
    matching,
    read_landing_folder,
    s3_options,
)
from forecourt.sources.parts import PartFolder
from forecourt.sources.store import WriteRejectedError, safe_folder_name
from forecourt.sources.versions import VersionedTable
from tests import delivery_model
from tests.support import (
    assert_same_rows,
    make_df,
    landing,
    max_partition_share,
    collect_rows,
    session_settings,
    make_zip,
)


def parse_csv_or_none(text):
    try:
        return delivery_model.parse_csv(text)
    except ValueError:
        return None


@settings(max_examples=2000, database=None)
@given(st.text('a,"\n\r', max_size=14), st.integers(1, 15))
def test_record_boundaries_match_reference_parser(text, block_chars):
    [member] = unzip.packed_members({"content": make_zip(("t.csv", text))})
    with patch.object(unzip, "BLOCK_CHARS", block_chars):
        blocks = list(unzip.blocks(member))
    expected = parse_csv_or_none(text)
    if not expected:
        assert blocks[-1]["fault"].startswith("malformed")
        return
    indexed_records = [(0, blocks[-1]["header"])]
    for block in blocks:
        indexed_records += enumerate(block["records"], start=block["first_record_no"])
    assert [(i, *parse_csv_or_none(record)) for i, record in indexed_records] == list(
        enumerate(expected)
    )


def test_split_fields_matches_reference_parser(spark):
    rng = random.Random(0)
    texts = {
        "".join(rng.choices('a🚚,"" \\\r\n$', k=rng.randrange(1, 10)))
        for _ in range(20_000)
    }
    records = {
        text: parse_csv_or_none(text) for text in texts if text == text.strip("\r\n")
    }
    expected = {
        text: parsed[0]
        for text, parsed in records.items()
        if parsed and len(parsed) == 1
    }
    df = make_df(spark, "record string", [(text,) for text in expected])
    assert dict(collect_rows(df, "record", F.expr(split_fields("record")))) == expected


def test_field_type_validation_requires_exact_formats(spark):
    texts = """1 +1 -0 007 1. .5 1.5 1e5 1E-5 1e 1e999 1d 1_0 0x1 \u0661 inf Infinity TRUE fAlse yes t
        -9223372036854775808 9223372036854775807 9223372036854775808 00000000000000000000001 2024 2024-02-29
        2023-02-29 2024-2-9 0000-01-01 0001-01-01 9999-12-31 1582-10-10 2024-01-01T10:00:00""".split()
    texts += [
        " 1",
        "1\n",
        *(
            f"2024-01-01 {time}"
            for time in ["", "23:59:59", "24:00:00", "23:59:60", "10:00"]
        ),
    ]
    df = make_df(spark, "field string", [(text,) for text in texts])
    assert_same_rows(
        collect_rows(
            df.selectExpr("field", *(fits("field", dtype) for dtype in TYPE_PATTERNS))
        ),
        [
            (text, *(delivery_model.fits(text, dtype) for dtype in TYPE_PATTERNS))
            for text in texts
        ],
    )


@pytest.mark.parametrize(
    "compression",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_multi_megabyte_field_is_read_intact(spark, compression):
    text = 'line, with "quotes" é\r\n' * 200_000
    escaped = text.replace('"', '""')
    landing_df = landing(
        spark,
        make_zip(
            ("notes.csv", f'text,id\n"{escaped}",1\nshort,2'), compression=compression
        ),
    )
    notes_df = read_zipped_csv(
        landing_df, "notes", {"id": "bigint", "text": "string", "absent": "date"}
    )
    assert sorted(collect_rows(notes_df)) == [
        ("1.zip", 1, 1, 1, text, None),
        ("1.zip", 1, 2, 2, "short", None),
    ]


def test_corrupt_archives_do_not_fail_the_job(spark):
    # Deliberately corrupt each byte of a valid archive, one at a time.
    archives = [
        make_zip(("t.csv", "id\n1\n2\n"), compression=compression)
        for compression in (zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA)
    ]
    corrupt_archives = [
        archive[:offset] + bytes([archive[offset] ^ mask]) + archive[offset + 1 :]
        for archive in archives
        for offset in range(len(archive))
        for mask in (1, 255)
    ]
    rows = [
        (f"{i}.zip", "2024-06-14", content)
        for i, content in enumerate(corrupt_archives)
    ]
    landing_df = make_df(
        spark, "object_key string, last_modified timestamp_ntz, content binary", rows
    )
    totals_df = (
        read_zipped_csv(landing_df, "t", {"id": "bigint"})
        .groupBy("object_key")
        .agg(F.sum("id").alias("total"))
    )
    assert set(collect_rows(totals_df, "total")) == {(3,)}


@pytest.mark.usefixtures("at_scale")
def test_large_archive_member_is_parsed_and_cast_in_parallel(spark):
    landing_df = landing(
        spark,
        make_zip(("t.csv", "id\n" + "1234567890\n" * 100_000), ("t.csv", "id\nx\n")),
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert max_partition_share(read_text_blocks(landing_df)) < 0.3
        assert (
            max_partition_share(read_zipped_csv(landing_df, "t", {"id": "bigint"}))
            < 0.3
        )


def test_archive_members_are_decompressed_in_parallel(spark, tmp_path):
    archive = make_zip(*((f"t{i}.csv", f"id\n{i}\n") for i in range(200)))
    (tmp_path / "bulk.zip").write_bytes(archive)
    for landing_df in (
        landing(spark, archive),
        read_landing_folder(spark, str(tmp_path)),
    ):
        assert max_partition_share(compute_member_digests(landing_df)) < 0.3


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ("", "abcd"),
        ("x", "ab"),
        ("*/1.zip", "ac"),
        ("**/2.zi?", "b"),
        ("{y,x.y}/", "cd"),
        ("[!x]", "c"),
        ("none", ""),
    ],
)
def test_glob_pattern_matches_keys_and_folders(spark, pattern, expected):
    landing_df = make_df(
        spark,
        "object_key string, id string",
        zip(["x/1.zip", "x/y/2.zip", "y/1.zip", "x.y"], "abcd"),
    )
    assert (
        "".join(sorted(row[1] for row in collect_rows(matching(landing_df, pattern))))
        == expected
    )


def test_s3_file_system_uses_session_hadoop_config(spark):
    # These are dummy credentials, and no network requests are made.
    s3a_conf = {
        "fs.s3a.endpoint.region": "eu-west-3",
        "fs.s3a.access.key": "made",
        "fs.s3a.secret.key": "up",
    }
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name, value in s3a_conf.items():
        hadoop_conf.set(name, value)
    options = s3_options(spark)
    for name in s3a_conf:
        hadoop_conf.unset(name)
    with patch("pyarrow.fs.S3FileSystem") as mock_s3_fs:
        assert (
            unzip.open_file_system("s3a://bucket/in box/_a.zip", options)[1]
            == "bucket/in box/_a.zip"
        )
    mock_s3_fs.assert_called_once_with(
        region="eu-west-3", access_key="made", secret_key="up"
    )


def test_reads_local_folder_as_landing_area(spark, tmp_path):
    folder = tmp_path / "in box é"
    content = make_zip(("t.csv", "id\n1\n"))
    keys = ["a.zip", "day=1/b c+d%20é.zip", "day=2/deep/e.zip", "day=2/note.txt"]
    last_modified = datetime(2024, 4, 7, 2, 30)
    for key in keys:
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(content)
        os.utime(folder / key, (0, last_modified.replace(tzinfo=UTC).timestamp()))

    landing_df = read_landing_folder(spark, str(folder))
    manifest_rows = collect_rows(
        build_manifest(landing_df), "object_key", "last_modified", "size_bytes"
    )
    assert_same_rows(
        manifest_rows, [(key, last_modified, len(content)) for key in keys]
    )
    assert_same_rows(
        collect_rows(read_zipped_csv(landing_df, "t", {"id": "bigint"})),
        [(key, 1, 1, 1) for key in keys[:3]],
    )
    assert_same_rows(
        collect_rows(read_landing_folder(spark, str(folder), "*=2"), "object_key"),
        [(keys[2],), (keys[3],)],
    )


def test_nested_landing_folder_is_listed_recursively_and_only_once(spark, tmp_path):
    keys = [f"{'_in/' * depth}{i}.zip" for depth in range(7) for i in range(30)]
    for key in keys:
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).touch()
    (tmp_path / "folder.zip").mkdir()
    landing_df = read_landing_folder(spark, str(tmp_path))
    (tmp_path / "_in/later.zip").touch()
    assert sorted(row[0] for row in collect_rows(landing_df)) == sorted(keys)
    assert max_partition_share(landing_df) < 0.3
    assert read_landing_folder(spark, str(tmp_path / "folder.zip")).count() == 0


def test_glob_pattern_prunes_folder_listing(spark, tmp_path):
    for day in ("2024/06/14", "2024/06/15", "2024/07/01"):
        (tmp_path / day).mkdir(parents=True)
        (tmp_path / day / "a.zip").touch()
    with patch("forecourt.sources.landing.matching", wraps=matching) as matching_spy:
        landing_df = read_landing_folder(spark, str(tmp_path), "2024/06/1[56]")
    assert collect_rows(landing_df, "object_key") == [("2024/06/15/a.zip",)]
    assert_same_rows(
        collect_rows(matching_spy.call_args.args[0], "object_key"),
        [("2024/06/14/a.zip",), ("2024/06/15/a.zip",)],
    )


@settings(database=None)
@given(st.text(), st.text())
def test_table_folder_names_are_safe_and_unique(name, other):
    assert re.fullmatch(r"[a-z0-9][a-z0-9_-]{0,80}", safe_folder_name(name))
    assert (safe_folder_name(name) == safe_folder_name(other)) == (name == other)


def test_store_rejects_columns_not_in_declared_schema(spark, store):
    for df in (
        spark.range(1).toDF("colour"),
        spark.range(1).selectExpr("string(id) AS id"),
    ):
        with pytest.raises(WriteRejectedError, match="category has no column"):
            store.append("category", df, "load")
    assert not store.exists("category")


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('stop')) AS id")
        )
    assert table.read().count() == 3
    table.replace(table.read().union(spark.range(2)))
    assert VersionedTable(spark, str(tmp_path)).read().count() == 5


def test_part_can_only_be_deleted_by_its_writer(spark, tmp_path):
    writer = PartFolder(spark, str(tmp_path))
    other_writer = PartFolder(spark, str(tmp_path))
    path = writer.write("part", spark.range(1))
    other_writer.discard_own(path)
    writer.discard_own(str(tmp_path))
    assert other_writer.find("part")
    writer.discard_own(path)
    assert list(tmp_path.iterdir()) == []
