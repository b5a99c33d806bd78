"""Base classes for streaming jobs: query lifecycle, catch-up runs and exactly-once writes."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tickloom.sources.filesystem import FileSystem
from tickloom.sources.scratch import workspace
from tickloom.sources.store import Store, Table

Stage = list[DataStreamWriter]

# Checkpoint label of the query that holds a job's state.
MAIN_QUERY = "offsets"


def read_state(
    store: Store, job_name: str, label: str = MAIN_QUERY
) -> DataFrame | None:
    """Read a query's state store as ``key`` and ``value`` columns, or return None if no batch has committed yet."""
    checkpoint_dir = store.path(f"streams/{job_name}/{label}")
    if not any(
        map(
            str.isdigit,
            FileSystem(store.spark, checkpoint_dir).children(
                f"{checkpoint_dir}/commits"
            ),
        )
    ):
        return None
    return store.spark.read.format("statestore").load(checkpoint_dir)


@contextmanager
def _managed_queries(
    writers: Iterable[DataStreamWriter], **trigger
) -> Iterator[list[StreamingQuery]]:
    """Start the queries and stop all of them on exit."""
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append((writer.trigger(**trigger) if trigger else writer).start())
            stack.callback(queries[-1].stop)
        yield queries


class StreamJob(ABC):
    """Runs one or more streaming queries that read the input table ``source`` and write tables to a store.

    Checkpoints (offsets and state) are kept in the same store, so a new job on it resumes where the last one stopped.
    """

    name: str
    source: str

    def __init__(self, store: Store):
        self.store = store
        self._files = FileSystem(store.spark, store.root)

    @abstractmethod
    def stages(self, stream: DataFrame, is_last: bool) -> Iterator[Stage]:
        """Yield the job's queries by stage. Stages start in order, so each may stream from earlier stages' tables.

        If ``is_last`` is true, no more input will arrive and the job must flush all buffered output.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def run(self, stream: DataFrame, **trigger) -> None:
        """Run all queries concurrently until one stops or fails. Kwargs are passed to ``DataStreamWriter.trigger``."""
        with _managed_queries(
            chain.from_iterable(self.stages(stream, is_last=False)), **trigger
        ) as queries:
            while not any(query.awaitTermination(1) for query in queries):
                continue

    def catch_up(self, stream: DataFrame) -> "StreamJob":
        """Process all available input, one stage at a time, then stop."""
        for stage in self.stages(
            stream, is_last=self._files.flag(self._own("input_ends"))
        ):
            self.work_off(stage)
        self._files.set_flag(self._own("input_ends"), False)
        return self

    def end_input(self) -> None:
        """Signal end of input, making the next `catch_up` the final run."""
        self._files.set_flag(self._own("input_ends"), True)

    @staticmethod
    def work_off(stage: Stage) -> None:
        with _managed_queries(stage, availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()

    def to_log(
        self, df: DataFrame, table: str, label: str = MAIN_QUERY, by: Sequence[str] = ()
    ) -> DataStreamWriter:
        """Build a writer that appends to a Parquet table partitioned by the ``by`` columns, then ``session_date``.

        Spark's file sink records each committed batch's files in a commit log inside the table. Readers use that log,
        so they never see duplicate or partial batches and can find a day's files without listing directories.
        """
        writer = df.writeStream.format("parquet").partitionBy(*by, "session_date")
        return writer.options(
            path=self.store.path(table), checkpointLocation=self._own(label)
        )

    def follow_log(self, table: str, schema: str) -> DataFrame:
        """Read a table written by `to_log` as a stream of complete, committed batches."""
        return self.store.spark.readStream.schema(
            f"{schema}, session_date date"
        ).parquet(self.store.path(table))

    def to_batches(
        self,
        df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        label: str = MAIN_QUERY,
    ) -> DataStreamWriter:
        """Build a writer that calls ``batch_fn`` with each batch and its ID. An unfinished batch reruns on restart."""

        def write_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            # Streams run for days, so clean up intermediate tables after every batch.
            with workspace(self.store.spark):
                batch_fn(batch, batch_id)

        return df.writeStream.foreachBatch(write_with_cleanup).option(
            "checkpointLocation", self._own(label)
        )

    def append(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Append idempotently from a `to_batches` callback. Each batch has its own partition, overwritten on retry."""
        self.store.table(table, "batch").write_partition(df, batch_id)

    def state(self, label: str = MAIN_QUERY) -> DataFrame | None:
        return read_state(self.store, self.name, label)

    def send_notice(
        self, df: DataFrame, label: str | None = None, topic: str = "notices"
    ) -> None:
        """Publish rows to the `notices` control stream. Reusing a ``label`` overwrites the rows published under it."""
        df.write.mode("overwrite").parquet(
            self._own(f"{topic}/{label or uuid.uuid4().hex}")
        )

    def notices(self, schema: str, topic: str = "notices") -> DataFrame:
        """Return the control stream, a side input to the job. Spark delivers each row in exactly one batch."""
        self._files.make_folder(self._own(topic))
        return self.store.spark.readStream.schema(schema).parquet(
            self._own(f"{topic}/*")
        )

    def _own(self, name: str) -> str:
        return self.store.path(f"streams/{self.name}/{name}")


class ForeachBatchJob(StreamJob):
    """Single-query job that writes each micro-batch to the store with ``write_batch``, which must be idempotent."""

    output_mode = "append"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``write_batch``."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the store."""

    def stages(self, stream: DataFrame, is_last: bool) -> Iterator[Stage]:
        yield [
            self.to_batches(self.transform(stream), self.write_batch).outputMode(
                self.output_mode
            )
        ]

    def load_carry(self, schema: StructType | str, batch_id: int) -> DataFrame | None:
        """Load the state that the previous batch saved with ``save_carry``."""
        return (
            self._carries().read_partition(schema, (batch_id - 1) % 2)
            if batch_id
            else None
        )

    def save_carry(self, state_df: DataFrame, batch_id: int) -> None:
        """Save state for the next batch. Two partitions alternate, so a retry can still read its starting state."""
        self._carries().write_partition(state_df, batch_id % 2)

    def _carries(self) -> Table:
        return self.store.table(f"streams/{self.name}/carry", "slot")
