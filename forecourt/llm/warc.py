"""Write pages as WARC archives, read archives as records, and assemble records into captures.

All file I/O uses Spark's built-in readers and writers, so it works on any file system that Spark supports and
task retries don't create duplicate output.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.frames import stored
from forecourt.llm.warc_records import RECORD_SCHEMA, compress_records, parse_files
from forecourt.operators.joins import salted_join
from forecourt.session import run_concurrently
from forecourt.sources.parts import resolve_hadoop_path

PAGE_ID_FIELD = "page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE_TYPES = ["response", "revisit", "resource"]
_CRLF = "\r\n"


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    pages_per_file: int = 10_000,
) -> None:
    """Write ``pages`` (page_id, url, html) as ``.warc.gz`` files to a new folder. ``captured_at`` must be in UTC.

    Each page produces a request, a response and a metadata record holding its id. The request and metadata link to
    the response via WARC-Concurrent-To. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the smallest page_id stores the payload, and the others become revisit records that refer to it.

    Null html becomes an empty payload, and a null or empty url becomes 'about:blank'. Spaces, tabs and line breaks in
    a url are percent-encoded. A null page_id is omitted from the metadata and sorts last. Duplicate rows are written
    again with the same record ids. Other columns are ignored, and empty input produces no records.
    """
    captures = _build_captures(pages)
    keyed = captures.withColumn(
        "content", F.when(F.length("payload") >= min_revisit_bytes, F.unhex("digest"))
    )
    first_page = F.min(
        F.struct(F.isnull("page_id"), "page_id", "record_id", "uri")
    ).alias("first")
    payload_groups = (
        keyed.where(F.isnotnull("content"))
        .groupBy("content")
        .agg(first_page, F.count("*").alias("pages"))
    )
    originals = payload_groups.where(F.col("pages") > 1).selectExpr(
        "content", "first.record_id AS original_id", "first.uri AS original_uri"
    )
    date = F.lit(captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"))
    records = keyed.join(stored(originals), "content", "left").select(
        _serialize_capture(date)
    )
    gzip_members = records.mapInArrow(compress_records, "members binary")
    writer = gzip_members.select(F.col("members").cast("string")).write.option(
        "maxRecordsPerFile", pages_per_file
    )
    writer.text(folder, compression="none", lineSep="\0")
    _rename_to_warc(pages.sparkSession, folder)


def read_warc(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path``, returning one row per record.

    Each file is read by a single task and can be at most 2 GB. ``headers`` holds a record's HTTP headers or named
    fields. ``payload_bytes`` and the SHA-256 ``payload_digest`` are computed from the remaining bytes, which are
    returned as ``payload`` only if ``with_payloads`` is true. A corrupt file yields the records before the error,
    followed by one row with only ``file`` and ``fault`` set.
    """
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
    files = spark.read.load(path, "binaryFile", **options).select("path", "content")
    return files.mapInArrow(
        partial(parse_files, with_payloads=with_payloads),
        from_arrow_schema(RECORD_SCHEMA),
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join ``read_warc`` records, across files, into one nested row per response, revisit or resource record.

    Returns record_id, target_uri, date, a ``response`` struct, and ``requests`` and ``metadata`` arrays. A record
    belongs to a capture if either references the other in WARC-Concurrent-To. Metadata also belongs to a capture if
    it references one of its requests. A revisit's ``response`` takes its payload fields from the referenced response,
    or nulls if that response is missing.

    Orphan records are dropped, and a capture with no related records has empty arrays. Duplicate request and
    metadata records are deduplicated, while duplicate responses produce duplicate rows. Null ids never match.
    Other columns are ignored, and empty input gives empty output.
    """
    records = stored(records.select(RECORD_SCHEMA.names))
    captures = records.where(F.col("record_type").isin(_CAPTURE_TYPES))
    payload_columns = ["payload_bytes", "payload_digest", "payload"]
    is_revisit = F.col("record_type") == "revisit"
    payloads = (
        captures.where(~is_revisit)
        .groupBy("record_id")
        .agg(F.min(F.struct(*payload_columns)).alias("content"))
    )
    originals = payloads.where(F.isnotnull("record_id")).selectExpr(
        "record_id AS refers_to", "content.*"
    )
    revisits = salted_join(
        captures.where(is_revisit).drop(*payload_columns),
        originals,
        "refers_to",
        "left",
    )
    resolved = captures.where(~is_revisit).unionByName(revisits)

    def filter_members(record_type: str) -> Column:
        members = F.filter(
            F.coalesce("members", F.array()),
            lambda member: member["record_type"] == record_type,
        )
        return F.sort_array(
            F.transform(members, lambda member: member.dropFields("record_type"))
        )

    status = (
        F.regexp_extract("headers", r"^HTTP/\S+ ([0-9]{3})", 1)
        .try_cast("int")
        .alias("status")
    )
    return resolved.join(
        _collect_concurrent_records(records, captures), "record_id", "left"
    ).select(
        "record_id",
        "target_uri",
        "date",
        F.struct("record_type", status, "headers", "refers_to", *payload_columns).alias(
            "response"
        ),
        filter_members("request").alias("requests"),
        filter_members("metadata").alias("metadata"),
    )


def get_header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(headers, rf"(?im)^\Q{name}\E:[ \t]*(.*)$", 1), F.lit("")
    )


def _collect_concurrent_records(records: DataFrame, captures: DataFrame) -> DataFrame:
    """Collect the request and metadata records linked to each ``record_id`` via WARC-Concurrent-To."""
    member = F.struct("record_type", "record_id", "headers", "payload").alias("member")
    related_records = records.where(F.col("record_type").isin("request", "metadata"))
    reverse_links = captures.select(
        F.col("record_id").alias("target"),
        F.explode("concurrent_to").alias("record_id"),
    )
    links = related_records.select(
        member, F.explode("concurrent_to").alias("target")
    ).unionByName(
        related_records.join(reverse_links, "record_id").select(member, "target")
    )
    is_request = F.col("member.record_type") == "request"
    request_links = links.where(is_request).select(
        F.col("member.record_id").alias("target"), F.col("target").alias("capture")
    )
    metadata_links = (
        links.where(~is_request)
        .join(request_links, "target", "left")
        .select("member", F.coalesce("capture", "target"))
    )
    by_capture = (
        links.where(is_request)
        .union(metadata_links)
        .groupBy(F.col("target").alias("record_id"))
    )
    return by_capture.agg(F.collect_set("member").alias("members"))


def _build_captures(pages: DataFrame) -> DataFrame:
    uri = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        "page_id",
        uri.alias("uri"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    return captures.withColumn("record_id", _build_record_id("response"))


def _build_record_id(record_type: str) -> Column:
    """Build a deterministic, name-based UUID so that retried tasks write the same ids."""
    hex_digest = F.md5(F.concat_ws(" ", F.lit(record_type), "page_id", "uri", "digest"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_capture(date: Column) -> list[Column]:
    """Serialize a capture's request, response and metadata records as binary columns."""
    original_id = F.col("original_id")
    record_id = F.col("record_id")
    is_revisit = F.coalesce(original_id != record_id, F.lit(False))
    common_fields = {"WARC-Date": date, "WARC-Target-URI": F.col("uri")}

    def serialize_concurrent(
        record_type: str, content_type: str, block: Column
    ) -> Column:
        id_fields = {
            "WARC-Type": F.lit(record_type),
            "WARC-Record-ID": _build_record_id(record_type),
            "WARC-Concurrent-To": record_id,
        }
        return _serialize_record(
            id_fields | common_fields | {"Content-Type": F.lit(content_type)}, block
        ).alias(record_type)

    host, path = (
        F.regexp_extract("uri", "^[^/?#]*(?://(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)", group)
        for group in (1, 2)
    )
    request = F.concat(
        F.lit("GET /"),
        path,
        F.lit(f" HTTP/1.1{_CRLF}"),
        _format_fields({"Host": host}),
        F.lit(_CRLF),
    )
    entity_headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    http_headers = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_CRLF}"), _format_fields(entity_headers), F.lit(_CRLF)
    )
    revisit_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": F.col("original_uri"),
        "WARC-Refers-To-Date": date,
    }
    response_fields = (
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": record_id,
        }
        | common_fields
        | {name: F.when(is_revisit, value) for name, value in revisit_fields.items()}
        | {"WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest")}
        | {"Content-Type": F.lit("application/http; msgtype=response")}
    )
    return [
        serialize_concurrent("request", "application/http; msgtype=request", request),
        _serialize_record(
            response_fields,
            http_headers,
            F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        ).alias("response"),
        serialize_concurrent(
            "metadata",
            "application/warc-fields",
            _format_fields({PAGE_ID_FIELD: F.col("page_id")}),
        ),
    ]


def _serialize_record(fields: Mapping[str, Column], *block: Column) -> Column:
    header = _format_fields(
        {**fields, "Content-Length": sum(map(F.octet_length, block))}
    )
    parts = [F.lit(f"WARC/1.1{_CRLF}"), header, F.lit(_CRLF), *block, F.lit(_CRLF * 2)]
    return F.concat(*(part.cast("binary") for part in parts))


def _format_fields(fields: Mapping[str, Column]) -> Column:
    """Format fields as header lines, skipping null values."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_CRLF))
        for name, value in fields.items()
    ]
    return F.concat_ws("", *lines)


def _rename_to_warc(spark: SparkSession, folder: str) -> None:
    """Rename the output files to '.warc.gz', since Spark's text writer always uses the '.txt' extension."""
    file_system, output_dir = resolve_hadoop_path(spark, folder)

    def rename(part_file) -> None:
        if not file_system.rename(
            part_file,
            output_dir.suffix(f"/{part_file.getName().removesuffix('.txt')}.warc.gz"),
        ):
            raise OSError(f"{part_file.toString()} could not be renamed")

    paths = [status.getPath() for status in file_system.listStatus(output_dir)]
    run_concurrently(
        spark, rename, [path for path in paths if path.getName().endswith(".txt")]
    )
