"""Base class for streaming jobs."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under one shared ``path``.

    On restart, Spark replays the uncommitted batch with the same ID and rows. Writes are keyed by batch ID,
    so restarting a job with the same path neither loses nor duplicates data.
    """

    TABLE: ClassVar[str]
    """The source table whose new rows the job consumes."""

    COLUMNS: ClassVar[Sequence[str]]
    """The columns required from the source table."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        """Start a query that processes all available data and then stops."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
        )
        return writer.trigger(availableNow=True).start(
            checkpointLocation=f"{self.path}/checkpoint"
        )

    def follow(
        self,
        open_feed: Callable[[], DataFrame],
        poll_interval_seconds: float | None = None,
        on_caught_up: Callable[[], None] | None = None,
    ) -> None:
        """Process available data once, or poll at an interval. Each run reopens the feed to pick up new commits."""
        while True:
            self.start(open_feed()).awaitTermination()
            if on_caught_up:
                on_caught_up()
            if poll_interval_seconds is None:
                return
            time.sleep(poll_interval_seconds)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the output table."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that Spark runs incrementally."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of ``transform`` output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the output table."""
