"""Attach group-level aggregates to each row, using salting to handle arbitrarily large groups."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

from tickloom.functions.columns import ColumnOrName
from tickloom.operators.skew import get_task_count

_SALTS_PER_TASK = 8


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_cols: list[str],
    aggregations: dict[str, tuple[Callable[..., Column], ColumnOrName]],
) -> DataFrame:
    """Add a column for each of ``aggregations``, computed over the rows that share ``key``, which must not be null.

    Each aggregation pairs an aggregate function with its input. The function must be able to merge its own partial
    results, as ``F.min`` and ``F.sum`` can. Each group is distributed across all tasks by ``salt_cols``, so the final
    aggregation only receives one partial result per salt. The input is scanned twice.
    """
    num_salts = _SALTS_PER_TASK * get_task_count(df.sparkSession)
    salted = df.withColumn("_salt", pmod(xxhash64(*salt_cols), lit(num_salts)))
    partial_aggs = salted.groupBy(key, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    group_window = Window.partitionBy(key)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted.join(final_aggs, [key, "_salt"]).drop("_salt")
