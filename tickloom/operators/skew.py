"""Ordered per-key operations that stay parallel under data skew.

Ordered operations are cheapest with each key's rows in one task, so the operators count rows first and split only if
there is a hot key. The count reads only the key and filter columns and is partially aggregated before the shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tickloom.functions.columns import ColumnOrName, Key, names
from tickloom.sources.scratch import checkpoint

HOT_KEY_ROWS_SETTING = "spark.tickloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

TASK_ROWS_SETTING = "spark.tickloom.taskRows"
DEFAULT_TASK_ROWS = 400_000

# Even a key just over the hot-key threshold yields this many blocks, so that they distribute evenly across tasks.
_BLOCKS_PER_HOT_KEY = 5

# Cap the number of ranges to keep the quantile sketch small; beyond this, the ranges get larger instead.
_MAX_RANGES = 20_000


def hot_key_rows(spark: SparkSession) -> int:
    """Return the hot-key threshold: the most rows of one key that a task may process before the key is split."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_block_size(spark: SparkSession) -> int:
    """Return the target number of rows per block when splitting a hot key."""
    return max(1, hot_key_rows(spark) // _BLOCKS_PER_HOT_KEY)


def find_hot_keys(
    rows: DataFrame, key: list[str], threshold: int | None = None
) -> DataFrame:
    """Return the keys whose row count exceeds the threshold, with their ``count``."""
    return (
        rows.groupBy(*key)
        .count()
        .filter(f"count > {threshold or hot_key_rows(rows.sparkSession)}")
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(rows: DataFrame, *key: ColumnOrName) -> DataFrame:
    """Repartition across all tasks, optionally by key, before a step that is expensive relative to its input size.

    Adaptive query execution would otherwise coalesce the partitions based on their size in bytes before that step.
    """
    return rows.repartition(get_task_count(rows.sparkSession), *key)


def repartition_by_size(rows: DataFrame, n_rows: int, *key: ColumnOrName) -> DataFrame:
    """Repartition about ``n_rows`` rows by key, scaling the partition count to keep the rows per task bounded.

    Adaptive query execution never exceeds the session's partition count and coalesces by compressed size, which is a
    fraction of the memory that a sort or hash table needs. Input that fits in one task is returned unchanged.
    """
    spark = rows.sparkSession
    n_partitions = ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return (
        rows.repartition(max(n_partitions, spark.sparkContext.defaultParallelism), *key)
        if n_partitions > 1
        else rows
    )


@dataclass(frozen=True)
class Census:
    """Row count and skew statistics for keyed rows, collected by one lightweight job."""

    total: int
    has_hot_key: bool

    @classmethod
    def of(cls, rows: DataFrame, *key: ColumnOrName) -> "Census":
        return cls.of_counts(rows.groupBy(*key).count())

    @classmethod
    def of_counts(cls, key_counts: DataFrame) -> "Census":
        """Build the statistics from a DataFrame with one ``count`` row per key."""
        total, max_count = key_counts.selectExpr("sum(count)", "max(count)").first()
        return cls(total or 0, (max_count or 0) > hot_key_rows(key_counts.sparkSession))


def latest(rows: DataFrame, key: Key, order: str) -> DataFrame:
    """Return the row with the highest ``order`` per key, using partial aggregation before the shuffle."""
    return _select_row_per_key(rows, names(key), max_by, order)


def first_row_per_key(rows: DataFrame, key: Key, order: str) -> DataFrame:
    """Return the row with the lowest ``order`` per key, using partial aggregation before the shuffle."""
    return _select_row_per_key(rows, names(key), min_by, order)


def _select_row_per_key(
    rows: DataFrame, key: list[str], agg_func: Callable[..., Column], order: str
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in key]
    selected = rows.groupBy(*key).agg(
        agg_func(expr(f"struct({', '.join(value_cols)})"), order).alias("_row")
    )
    return selected.selectExpr(
        *(name if name in key else f"_row.{name}" for name in rows.columns)
    )


@dataclass(frozen=True)
class Ordering:
    """Per-key ordering by a numeric column and then the tiebreakers ``ties``, which together must be unique per key.

    If there is a hot key, the column is bucketed into ranges of about one block each. Windows then run per
    range, and only one summary row per range passes through a window over the whole key.
    """

    key: list[str]
    order: str
    cuts: list[float]
    ties: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Key,
        order: str,
        census: Census | None = None,
        ties: Sequence[str] = (),
    ) -> "Ordering":
        """Build an ordering valid for ``rows`` and any subset of them. Counts the rows unless ``census`` is given."""
        key = names(key)
        census = census or Census.of(rows, *key)
        if not census.has_hot_key:
            return cls(key, order, [], ties)
        n_ranges = min(
            census.total // get_block_size(rows.sparkSession) + 1, _MAX_RANGES
        )
        quantiles = rows.approxQuantile(
            order, [n / n_ranges for n in range(1, n_ranges)], 0.25 / n_ranges
        )
        return cls(key, order, sorted(set(quantiles)), ties)

    def with_previous(self, rows: DataFrame, source: str, target: str) -> DataFrame:
        """Add the previous row's ``source`` as ``target``, null on a key's first row. ``source`` must not be null."""
        return self.with_last_before(rows, {target: source})

    def with_last_before(
        self, rows: DataFrame, sources: Mapping[str, str]
    ) -> DataFrame:
        """For each target name in ``sources``, add its source column's last non-null value in the key's earlier rows."""

        def last_before(name: str, window: WindowSpec) -> Column:
            return last(name, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        if not self.cuts:
            return rows.withColumns(
                {
                    name: last_before(source, self._window())
                    for name, source in sources.items()
                }
            )
        rows = self._with_range(rows)
        carry_cols = {name: f"_before_{name}" for name in sources}
        sort_key = struct(self.order, *self.ties)
        range_ends = rows.groupBy(*self.key, "_range").agg(
            *(
                max_by(source, when(isnotnull(source), sort_key)).alias(
                    carry_cols[name]
                )
                for name, source in sources.items()
            )
        )
        range_starts = range_ends.withColumns(
            {
                name: last_before(name, self._across_ranges())
                for name in carry_cols.values()
            }
        )
        range_window = self._window("_range")
        last_values = {
            name: coalesce(last_before(source, range_window), carry_cols[name])
            for name, source in sources.items()
        }
        return (
            rows.join(range_starts, [*self.key, "_range"])
            .withColumns(last_values)
            .drop("_range", *carry_cols.values())
        )

    def with_number(self, rows: DataFrame, target: str) -> DataFrame:
        """Add the 1-based row number within each key, as BIGINT."""
        return self.with_running_total(rows, lit(1), target)

    def with_running_total(
        self, rows: DataFrame, amount: ColumnOrName, target: str
    ) -> DataFrame:
        """Add the running total of ``amount`` per key, including the current row. ``amount`` must not be null."""

        def running_sum(*partition_cols: str) -> Column:
            return F.sum(amount).over(
                self._window(*partition_cols).rowsBetween(Window.unboundedPreceding, 0)
            )

        if not self.cuts:
            return rows.withColumn(target, running_sum())
        rows = self._with_range(rows)
        range_totals = rows.groupBy(*self.key, "_range").agg(
            F.sum(amount).alias("_size")
        )
        offset = F.sum("_size").over(self._across_ranges()) - col("_size")
        range_offsets = range_totals.select(
            *self.key, "_range", offset.alias("_before")
        )
        total = running_sum("_range") + col("_before")
        return (
            rows.join(range_offsets, [*self.key, "_range"])
            .withColumn(target, total)
            .drop("_range", "_before")
        )

    def _with_range(self, rows: DataFrame) -> DataFrame:
        splits = [float("-inf"), *self.cuts, float("inf")]
        bucketed = Bucketizer(
            splits=splits, inputCol=self.order, outputCol="_range"
        ).transform(rows)
        return checkpoint(bucketed.withColumn("_range", col("_range").cast("int")))

    def _window(self, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*self.key, *partition_cols).orderBy(
            self.order, *self.ties
        )

    def _across_ranges(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy("_range")
