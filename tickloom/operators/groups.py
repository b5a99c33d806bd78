"""Apply a Python function to sorted groups, batching multiple groups into each Arrow table.

For small groups this is several times faster than ``applyInArrow``, which makes one call per group.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number
from pyspark.sql.types import StructType

GroupsFunction = Callable[[pa.Table, list[int]], pa.Table]

_GROUP_ROW_NUMBER = "_place_in_group"


def rebatch_as_tables(
    batches: Iterator[pa.RecordBatch], rows_per_table: int
) -> Iterator[pa.Table]:
    """Rebatch record batches of any size into tables of ``rows_per_table`` rows. The last table may be smaller."""
    buffer, remaining = [], rows_per_table
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.Table.from_batches([*buffer, batch[:remaining]]).combine_chunks()
            batch = batch[remaining:]
            buffer = []
            remaining = rows_per_table
        if len(batch):
            buffer.append(batch)
            remaining -= len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _apply_to_groups(
    function: GroupsFunction, batches: list[pa.RecordBatch]
) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(batches).combine_chunks()
    group_starts = np.flatnonzero(table[_GROUP_ROW_NUMBER].to_numpy() == 1).tolist()
    return (
        function(
            table.drop_columns(_GROUP_ROW_NUMBER), [*group_starts, table.num_rows]
        ).to_batches()
        if group_starts
        else []
    )


def _map_partition(
    batches: Iterator[pa.RecordBatch], function: GroupsFunction
) -> Iterator[pa.RecordBatch]:
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        group_starts = np.flatnonzero(batch[_GROUP_ROW_NUMBER].to_numpy() == 1)
        if len(group_starts):
            yield from _apply_to_groups(
                function, [*pending_batches, batch[: group_starts[-1]]]
            )
            pending_batches = [batch[group_starts[-1] :]]
        else:
            pending_batches.append(batch)
    if pending_batches:
        yield from _apply_to_groups(function, pending_batches)


def map_sorted_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: str,
    function: GroupsFunction,
    schema: StructType | str,
) -> DataFrame:
    """Call ``function`` on tables of complete groups, passing each group's start offset followed by the row count.

    A task holds one Arrow batch plus one group in memory, so the caller must bound the group size.
    """
    numbered_df = df.withColumn(
        _GROUP_ROW_NUMBER, row_number().over(Window.partitionBy(*groups).orderBy(order))
    )
    return numbered_df.sortWithinPartitions(*groups, order).mapInArrow(
        partial(_map_partition, function=function), schema
    )
