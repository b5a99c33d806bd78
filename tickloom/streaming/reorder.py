"""Reorder a stream whose files arrive out of order, for jobs that require ordered input."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickloom.functions.clock import epoch_seconds
from tickloom.sources.schemas import SCHEMAS
from tickloom.sources.store import Store
from tickloom.streaming.job import Stage, StreamJob
from tickloom.streaming.windows import WindowLogJob

# The monotonically non-decreasing timestamp column of each source.
ARRIVAL_TIME_COLUMNS = {
    "ticks": "received_at",
    "feed_messages": "received_at",
    "order_book": "polled_at",
    "minute_bars": "ts",
}


class ReorderBuffer(WindowLogJob):
    """Buffers each row until a row more than ``delay`` seconds newer has been read, then emits it.

    Rows from the same second are emitted together, so each output batch is strictly later than the previous one.
    Duplicates are emitted once. Each row has its own state entry, so a high-volume instrument does not cause skew.
    A row that arrives after its second has been emitted is discarded and reported in `dropped`.
    """

    width = 1

    def __init__(self, store: Store, source: str, delay: int, name: str | None = None):
        if delay < 0:
            raise ValueError("a delay cannot be negative")
        super().__init__(store)
        self.name = name or f"ordered_{source}"
        self.source = source
        self.delay = delay
        self.window_schema = SCHEMAS[source]

    def summarise(self, stream: DataFrame) -> DataFrame:
        watermarked_df = self.watermarked(stream.select("*", self._second()))
        return self.in_windows(
            watermarked_df, stream.columns, F.count("*").alias("n_rows")
        )

    def count(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy(self._second()).agg(
            expr("string(NULL) AS drop_reason"), F.count("*").alias("n_rows")
        )

    def follow(self) -> DataFrame:
        """Return the reordered stream."""
        return self.follow_windows().drop("second", "n_rows", "session_date")

    def result(self) -> DataFrame:
        """Return the emitted rows, with each row's number of on-time occurrences in ``copies``."""
        return (
            self.closed_windows().drop("second").withColumnRenamed("n_rows", "copies")
        )

    def _second(self) -> Column:
        return epoch_seconds(ARRIVAL_TIME_COLUMNS[self.source]).alias("second")


class ReorderedJob(ReorderBuffer):
    """Runs a job behind a `ReorderBuffer`: the same output regardless of read order, ``delay`` seconds later."""

    def __init__(self, job: StreamJob, delay: int):
        super().__init__(job.store, job.source, delay, f"{job.name}_input")
        self.job = job

    def stages(self, stream: DataFrame, is_last: bool) -> Iterator[Stage]:
        yield from super().stages(stream, is_last)
        yield from self.job.stages(self.follow(), is_last)

    def result(self) -> DataFrame:
        return self.job.result()
