import gzip
import hashlib
import re
import zlib
from collections import Counter
from datetime import datetime

from forecourt.llm.queries import archived_pages
from forecourt.llm.warc import assemble_captures, read_warc, write_warc
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_df, collect_rows

SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2024, 6, 15)


def record(record_type, record_id, *concurrent_ids, block=b"", extra=""):
    concurrent_headers = "".join(
        f"WARC-Concurrent-To: <{concurrent_id}>\r\n" for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <{record_id}>\r\n{concurrent_headers}{extra}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_pages_round_trip_byte_for_byte(spark, tmp_path):
    # Synthetic payloads that mimic WARC record boundaries and headers.
    warc_like_pages = ["\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 4] * 3
    pages = [*EDGE_CASE_TEXTS, *warc_like_pages, "é" * 9_000_000]
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(pages)
    ]
    rows += [
        (None, None, "same" * 30),
        (None, None, "same" * 30),
        (50, "http://example.com/a b\r\nWARC-Type: x", "p"),
    ]
    write_warc(
        with_conflicting_columns(make_df(spark, SCHEMA, rows), "digest"),
        str(tmp_path / "out"),
        CAPTURED_AT,
        100,
        2,
    )
    captures = assemble_captures(read_warc(spark, str(tmp_path / "out"))).collect()
    uris = (
        [url for _, url, _ in rows[:-3]]
        + ["about:blank"] * 2
        + ["http://example.com/a%20b%0D%0AWARC-Type:%20x"]
    )
    expected = Counter(
        (uri, (html or "").encode()) for uri, (_, _, html) in zip(uris, rows)
    )
    assert (
        Counter((row.target_uri, bytes(row.response.payload)) for row in captures)
        == expected
    )
    assert {
        (row.response.status, len(row.requests), len(row.metadata)) for row in captures
    } == {(200, 1, 1)}
    assert sum(row.response.record_type == "revisit" for row in captures) == 2


def test_each_record_is_a_gzip_member_with_correct_content_length(spark, tmp_path):
    pages_df = make_df(
        spark,
        SCHEMA,
        [
            (1, "http://example.com/a?b#c", "ü" * 60),
            (2, "http://example.com", "ü" * 60),
        ],
    )
    write_warc(pages_df, str(tmp_path / "out"), CAPTURED_AT)
    remaining = b"".join(
        path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz")
    )
    blocks = {}
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and block[int(header.rpartition(b" ")[2]) :] == b"\r\n\r\n"
        )
        blocks.setdefault(
            re.search(rb"WARC-Type: (\w+)", header)[1].decode(), []
        ).append(block[:-4])
        remaining = decompressor.unused_data
    assert b"GET /a?b HTTP/1.1\r\nHost: example.com\r\n\r\n" in blocks["request"]
    assert sorted(blocks["metadata"]) == [b"page-id: 1\r\n", b"page-id: 2\r\n"]
    assert blocks["response"] == [blocks["revisit"][0] + "ü".encode() * 60]


def test_joins_third_party_records_across_files_in_either_link_direction(
    spark, tmp_path
):
    plain_records = [
        record("request", "q1"),
        record("metadata", "m1", "q1"),
        record("metadata", "m2", "r1", "q1"),
    ]
    plain_records += [
        record("request", "q2", "r2"),
        record("request", "orphan", "nobody"),
        record("warcinfo", "info"),
    ]
    gzip_records = [
        record("response", "r1", "q1", block=b"one"),
        record("revisit", "r2", extra="WARC-Refers-To: <r1>\r\n"),
    ]
    gzip_records += [
        record("resource", "r3", block=b"three"),
        record("revisit", "r4", extra="WARC-Refers-To: <lost>\r\n"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures = {
        row.record_id: (
            row.response.payload,
            [related.record_id for related in row.requests + row.metadata],
        )
        for row in assemble_captures(read_warc(spark, str(tmp_path))).collect()
    }
    assert captures == {
        "<r1>": (b"one", ["<q1>", "<m1>", "<m2>"]),
        "<r2>": (b"one", ["<q2>"]),
        "<r3>": (b"three", []),
        "<r4>": (None, []),
    }


def test_corrupt_file_yields_valid_records_and_an_error_row(spark, tmp_path):
    # These archives are deliberately corrupted.
    valid_record = record("resource", "r", block=b"payload")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-8])
    (tmp_path / "junk.warc").write_bytes(valid_record + b"junk")
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:20]
    )
    result_df = read_warc(spark, str(tmp_path)).selectExpr(
        "record_id", "fault IS NOT NULL"
    )
    assert Counter(collect_rows(result_df)) == {("<r>", False): 3, (None, True): 3}


def test_duplicate_100_byte_payloads_become_revisits_of_lowest_page_id(
    spark, tmp_path, at_scale
):
    pages = [
        "é" * 50,
        "x" * 99,
        None,
        "é" * 50,
        "x" * 99,
        "",
        *["é" * 50] * 200,
        "y" * 100,
    ]
    make_df(
        spark,
        SCHEMA,
        [(page_id, None, html) for page_id, html in enumerate(pages)][::-1],
    ).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        (
            page_id,
            len(body),
            hashlib.sha256(body).hexdigest(),
            *(("revisit", 0) if is_revisit else ("response", None)),
            1,
        )
        for page_id, html in enumerate(pages)
        for body, is_revisit in [
            ((html or "").encode(), page_id > 0 and html == pages[0])
        ]
    ]
    assert sorted(collect_rows(archived_pages(spark, str(tmp_path)))) == expected


def test_empty_table_yields_no_captures(spark, tmp_path):
    make_df(spark, SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).count() == 0
