"""Upsert tables with one current row per key. Write cost scales with the number of keys a batch updates."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickloom.operators.skew import latest
from tickloom.sources.store import Table
from tickloom.streaming.job import ForeachBatchJob


class UpsertAggregationJob(ForeachBatchJob):
    """Upserts the output of ``transform``, a stateful aggregation by ``key`` that runs in update mode.

    Each batch writes its updated rows to the next ``slot`` partition; a key's current row is the one with the highest
    ``batch``. When a level's slots are full, their current rows are compacted into one slot of the next level. Slots
    correspond to the digits of the batch ID in base ``slots_per_level``, so writes need no file listing. A row is
    rewritten once per level, and a million batches need five levels.
    """

    key: tuple[str, ...]
    schema: str
    output_mode = "update"
    slots_per_level = 16

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch", lit(batch_id).cast("bigint"))
        table = self._table
        fanout = self.slots_per_level
        for level in count():
            slots, slot_index = (
                range(level * fanout, (level + 1) * fanout),
                batch_id // fanout**level % fanout,
            )
            table.write_partition(rows, slots[slot_index])
            if slot_index < fanout - 1:
                return
            versions = reduce(
                DataFrame.union,
                (table.read_partition(self._stored_schema, slot) for slot in slots),
            )
            rows = latest(versions, self.key, "batch")

    def result(self) -> DataFrame:
        return latest(self._table.read(self._stored_schema), self.key, "batch").drop(
            "batch"
        )

    def changed_since(self, batch_id: int) -> DataFrame:
        """Return the current rows of keys updated after ``batch_id``, with ``batch`` as a cursor for the next call."""
        return latest(
            self._table.read(self._stored_schema).filter(col("batch") > batch_id),
            self.key,
            "batch",
        )

    @property
    def _table(self) -> Table:
        return self.store.table(self.name, "slot")

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, batch bigint"
