"""Dated run logs for troubleshooting load failures."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.literals import json_literal
from forecourt.ingest import journal
from forecourt.ingest.load import Load
from forecourt.operators.columns import union_by_name
from forecourt.operators.ordering import sort_global
from forecourt.sources.archives import ARRIVAL_ORDER
from forecourt.sources.parts import list_paths, write_text


def run_with_logging(
    load: Load, objects: DataFrame, quarantine: bool = False
) -> DataFrame:
    """Run a load, write its log to a table and a text file named by run date, and return the log entries."""
    logs = journal.run_logs(load.store)
    if not logs.has(load.load_id) or not load.is_finished():
        start_ts = datetime.now(UTC)
        load.run(objects, quarantine)
        audit = journal.audit(load.store).read(load.load_id)
        entries = build_log_entries(
            audit,
            f"log_{load.run_ts:%Y-%m-%d}.txt",
            start_ts,
            max(start_ts, datetime.now(UTC)),
        )
        _write_text_log(entries, f"{load.store.root}/logs/log_{load.run_ts:%Y-%m-%d}")
        logs.revise(load.load_id, load.run_ts, entries)
    return logs.read(load.load_id).drop("run_ts")


def build_log_entries(
    audit: DataFrame, log_name: str, start_ts: datetime, end_ts: datetime
) -> DataFrame:
    """Build log entries for a load's failures, newest first, followed by its start and end times."""
    failures = audit.filter("status = 'failed'").selectExpr(
        "0 AS section",
        "'failure' AS kind",
        *ARRIVAL_ORDER,
        "table_name",
        "error AS message",
    )
    time_entries = [
        {
            "section": section,
            "kind": kind,
            "message": f"{kind} : {timestamp:%Y-%m-%d %H:%M:%S.%f}",
        }
        for section, (kind, timestamp) in enumerate(
            [("start_time", start_ts), ("end_time", end_ts)], start=1
        )
    ]
    footer = audit.sparkSession.range(0, 1, numPartitions=1).select(
        F.inline(
            json_literal(
                time_entries,
                "array<struct<section: int, kind: string, message: string>>",
            )
        )
    )
    sort_order = [F.asc("section"), *map(F.desc, ARRIVAL_ORDER)]
    return sort_global(union_by_name([failures, footer]), sort_order).select(
        F.lit(log_name).alias("log_name"),
        F.col("row_no").alias("entry_no"),
        "kind",
        "object_key",
        "member_no",
        "table_name",
        "message",
    )


def _write_text_log(entries: DataFrame, stem: str) -> None:
    """Write one line per entry to ``<stem>.txt``, or to a numbered file for subsequent runs on the same date."""
    spark = entries.sparkSession
    source = F.format_string(
        "%s (%s, member %d)",
        F.coalesce("table_name", F.lit("-")),
        "object_key",
        "member_no",
    )
    line = F.concat_ws(" : ", F.when(F.col("kind") == "failure", source), "message")
    # toLocalIterator runs one job per partition. Re-sorting lets Spark coalesce small partitions and preserve order.
    lines = (
        entries.orderBy("entry_no")
        .select(F.regexp_replace(line, r"\R", " "))
        .toLocalIterator(prefetchPartitions=True)
    )
    log_count = len(list_paths(spark, f"{stem}*.txt"))
    write_text(
        spark,
        f"{stem}.{log_count + 1}.txt" if log_count else f"{stem}.txt",
        (row[0] for row in lines),
    )
