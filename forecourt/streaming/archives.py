"""Load archives as they land, instead of in a nightly batch."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from forecourt.ingest import journal
from forecourt.ingest.load import Load
from forecourt.operators.groups import sum_by_key
from forecourt.schemas import LANDING_COLUMNS
from forecourt.sources.landing import is_archive
from forecourt.sources.store import FileStore
from forecourt.sources.tables import LANDING_TABLE
from forecourt.streaming.job import StreamingJob


class ContinuousLoad(StreamingJob):
    """Run a separate ``Load`` for each micro-batch of landing objects, so each archive is loaded exactly once.

    Rows are stamped with ``run_ts``, which defaults to the batch's processing time in UTC. Streams that write to
    the same store need unique names. A corrupt archive or member does not stop the stream. A failed table write
    stops it before the batch is committed, so the write is retried on restart.
    """

    TABLE = LANDING_TABLE
    COLUMNS = tuple(LANDING_COLUMNS)

    def __init__(
        self, store: FileStore, name: str = "landing", run_ts: datetime | None = None
    ):
        super().__init__(f"{store.root}/streams/{name}")
        self._store = store
        self._name = name
        self._run_ts = run_ts

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_archive())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        run_ts = self._run_ts or datetime.now(UTC).replace(tzinfo=None)
        load = Load(self._store, run_ts, load_id=f"{self._name}-{batch_id:010d}")
        outcomes = summarize_archive_outcomes(batch_df, load.run(batch_df))
        load.require_all_writes()
        journal.archive_audit(self._store).add(load.load_id, run_ts, outcomes)

    def read(self) -> DataFrame:
        return (
            journal.archive_audit(self._store)
            .read(f"{self._name}-[0-9]*")
            .drop("run_ts")
        )


def summarize_archive_outcomes(archives: DataFrame, report: DataFrame) -> DataFrame:
    """Aggregate a load report by archive. Archives with no members are absent from the report but still get a row."""
    members = report.selectExpr(
        "object_key",
        "int(member_no = 0) AS unreadable",
        "int(status = 'loaded') AS loaded_members",
        "int(status = 'failed' AND member_no > 0) AS failed_members",
        "rows_written",
        "rows_dropped",
    )
    totals = sum_by_key(["object_key"], members, archives.select("object_key"))
    return totals.selectExpr(
        "object_key", "unreadable = 0 AS readable", "* EXCEPT (object_key, unreadable)"
    )
