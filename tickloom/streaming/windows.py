"""Jobs that aggregate rows into event-time windows and emit each window once the watermark has passed it.

Event time is the ``second`` column: wall-clock seconds since 1970, so windows do not depend on the session time zone.
"""

from abc import abstractmethod
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.clock import date_of, from_epoch_seconds
from tickloom.functions.columns import ColumnOrName
from tickloom.streaming.job import Stage, StreamJob


def session_date() -> Column:
    return date_of(from_epoch_seconds("second")).alias("session_date")


class WatermarkedJob(StreamJob):
    """Aggregates tumbling windows of ``width`` seconds, which close when event time is ``delay`` past their end.

    Spark keeps state only for open windows. At the end of the input, the watermark is advanced just far enough to
    flush them, so the job can be resumed with the next trading session.
    """

    width: int
    delay: int = 0

    @abstractmethod
    def main_query(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stateful query that aggregates the windows."""

    def side_queries(self, stream: DataFrame) -> Stage:
        return []

    def stages(self, stream: DataFrame, is_last: bool) -> Iterator[Stage]:
        yield [self.main_query(stream), *self.side_queries(stream)]
        if is_last and (state := self.state()) is not None:
            self.send_notice(
                state.select(
                    (unix_seconds(F.max("key.window.end")) + self.delay).alias("second")
                )
            )
            yield [self.main_query(stream)]

    def watermarked(
        self, df: DataFrame, extra_heartbeats: DataFrame | None = None
    ) -> DataFrame:
        """Return ``df`` with a watermark that trails the maximum ``second`` in ``df`` and ``extra_heartbeats``."""
        heartbeats = self.notices("second bigint")
        heartbeats = (
            heartbeats
            if extra_heartbeats is None
            else heartbeats.unionByName(extra_heartbeats)
        )
        combined = df.select("second", struct("*").alias("row")).unionByName(
            heartbeats, allowMissingColumns=True
        )
        timestamped = combined.filter("second IS NOT NULL").withColumn(
            "_time", timestamp_seconds("second")
        )
        # Reference the event-time column to block predicate pushdown: filtering heartbeats early stalls the watermark.
        row = when(isnotnull("_time"), col("row"))
        watermarked_df = timestamped.withWatermark(
            "_time", f"{self.delay} seconds"
        ).withColumn("row", row)
        return watermarked_df.filter("row IS NOT NULL").select("row.*", "_time")

    def in_windows(
        self, watermarked_df: DataFrame, key: list[ColumnOrName], *aggregates: Column
    ) -> DataFrame:
        """Aggregate by key and tumbling window, returning the window start as ``second``."""
        windows = watermarked_df.groupBy(
            window("_time", f"{self.width} seconds"), *key
        ).agg(*aggregates)
        return windows.withColumn("second", unix_seconds("window.start")).drop("window")


class WindowLogJob(WatermarkedJob):
    """Appends closed windows to ``<name>_windows``, which downstream stages read in event-time order.

    Spark silently drops rows that arrive after their window has closed. To account for them, a second query writes
    input row counts per window to ``<name>_arrivals``, and `dropped` reconciles the two tables.
    """

    window_schema: str
    overdue_reason = "overdue"

    @abstractmethod
    def summarise(self, stream: DataFrame) -> DataFrame:
        """Aggregate with `in_windows` into rows of ``window_schema``, each with its input row count in ``n_rows``."""

    @abstractmethod
    def count(self, batch: DataFrame) -> DataFrame:
        """Count a batch's rows as ``n_rows`` by window start (``second``) and ``drop_reason`` (null for valid rows)."""

    def main_query(self, stream: DataFrame) -> DataStreamWriter:
        return self.to_log(
            self.summarise(stream).select("*", session_date()), f"{self.name}_windows"
        )

    def side_queries(self, stream: DataFrame) -> Stage:
        def write_counts(batch: DataFrame, batch_id: int) -> None:
            self.append(f"{self.name}_arrivals", self.count(batch), batch_id)

        return [self.to_batches(stream, write_counts, "arrivals")]

    def follow_windows(self) -> DataFrame:
        return self.follow_log(f"{self.name}_windows", self._logged_schema)

    def closed_windows(self) -> DataFrame:
        return self.store.table(f"{self.name}_windows").read(self._logged_schema)

    def dropped(self) -> DataFrame:
        """Return the number of dropped input rows (``n_rows``) by ``session_date`` and ``drop_reason``.

        A late row is reported only after its own window or a later one has been written.
        """
        arrivals = self.store.table(f"{self.name}_arrivals").read(
            "second bigint, drop_reason string, n_rows bigint"
        )
        emitted = self.closed_windows().selectExpr(
            "second", "string(NULL) AS drop_reason", "-n_rows AS n_rows"
        )
        is_final = isnotnull("drop_reason") | (
            col("second") <= emitted.agg(F.max("second")).scalar()
        )
        reason = coalesce("drop_reason", lit(self.overdue_reason)).alias("drop_reason")
        diff = (
            arrivals.filter(is_final)
            .union(emitted)
            .groupBy("second", reason)
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        return (
            diff.filter("n_rows > 0")
            .groupBy(session_date(), "drop_reason")
            .agg(F.sum("n_rows").alias("n_rows"))
        )

    @property
    def _logged_schema(self) -> str:
        return f"{self.window_schema}, second bigint, n_rows bigint"
