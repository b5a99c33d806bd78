"""Incremental change detection: reduce a log of observations to the rows where a value changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, expr, lag, lit

from tickloom.operators.joins import lookup_join
from tickloom.operators.skew import Census, Ordering
from tickloom.sources.scratch import checkpoint


def _join_carry_state(
    df: DataFrame, carry_state: DataFrame | None, key: str, order: str
) -> DataFrame:
    """Keep the rows newer than the carry state, and add their key's ``last_value`` and ``n_changes`` from it."""
    if carry_state is None:
        return df.withColumns({"last_value": lit(None), "n_changes": lit(0)})
    return (
        lookup_join(df, carry_state, key)
        .filter(f"last_order IS NULL OR {order} > last_order")
        .drop("last_order")
    )


def _drop_repeated_values(
    df: DataFrame, key: str, order: str, value: str, bucket: Column | None
) -> DataFrame:
    """Drop consecutive repeats of ``value`` within each bucket, since they cannot be changes.

    Falls back to deduplicating on key and order if there is no bucket or one is too large for a single task.
    """
    if bucket is None or Census.of(df, key, bucket).has_hot_key:
        return df.dropDuplicates([key, order])
    previous_value = lag(value).over(Window.partitionBy(key, bucket).orderBy(order))
    return (
        df.withColumn("_before", previous_value)
        .filter(f"{value} IS DISTINCT FROM _before")
        .drop("_before")
    )


def find_changes(
    df: DataFrame,
    carry_state: DataFrame | None,
    key: str,
    order: str,
    value: str,
    bucket: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the change rows and the carry state for the next batch.

    A change is a key's first row, or a row whose ``value`` differs from the previous row's. Each gets ``previous``
    and a one-based ``change_no``. ``value`` must not be null, but may be a struct of nullable fields.
    The carry state has one row per key, and rows at or before its ``last_order`` are ignored.
    A ``bucket`` expression that is non-decreasing in ``order``, such as the arrival minute, makes hot keys cheaper.
    """
    key_counts = Census.of(df, key)
    seen_offsets = df.selectExpr(key, f"{order} AS last_order")
    df = _join_carry_state(df, carry_state, key, order)
    if key_counts.has_hot_key:
        df = checkpoint(_drop_repeated_values(df, key, order, value, bucket))
        key_counts = Census.of(df, key)
    ordering = Ordering.of(df, key, order, key_counts)

    changed_rows = (
        ordering.with_previous(df, value, "previous")
        .withColumn("previous", coalesce("previous", "last_value"))
        .filter(f"{value} IS DISTINCT FROM previous")
    )
    changes = checkpoint(
        ordering.with_number(changed_rows, "change_no")
        .withColumn("change_no", expr("change_no + coalesce(n_changes, 0)"))
        .drop("last_value", "n_changes")
    )

    state_updates = changes.selectExpr(
        key, f"{value} AS last_value", "change_no AS n_changes"
    )
    state_updates = state_updates.unionByName(seen_offsets, allowMissingColumns=True)
    state_by_key = (
        state_updates if carry_state is None else state_updates.unionByName(carry_state)
    ).groupBy(key)
    return changes, state_by_key.agg(
        expr("max_by(last_value, n_changes) AS last_value"),
        expr("max(n_changes) AS n_changes"),
        expr("max(last_order) AS last_order"),
    )
