"""Split long series into blocks that run in parallel and produce the same result as a sequential pass.

Blocks end on day boundaries, and each includes an overlap copied from the preceding bars. That is enough for
window functions. A recurrence depends on the full history, so each block warms up on its overlap, and the
resulting state is compared bit for bit with the previous block's final state. Mismatches are rare, and those
blocks are recomputed from the correct state. If that invalidates the next block boundary in turn, ``routes``
is used to predict the start states.

Windows that span a whole series in this module operate on one row per day or per block, never on individual bars.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    sequence,
    struct,
    when,
)

from tickloom.functions.clock import date_of
from tickloom.operators.joins import lookup_join
from tickloom.operators.recurrences import ENTRY, OWN, STATE, Recurrence
from tickloom.operators.routes import predict_start_states, explore
from tickloom.operators.skew import get_block_size, hot_key_rows, find_hot_keys
from tickloom.sources.scratch import checkpoint, materialize_with_stats

# DAY_SPAN holds the offsets, within a long series, of the first and last bar of the row's day.
BLOCK, DAY_SPAN = "_block", "_day_span"


def with_day_spans(bars: DataFrame, key: list[str]) -> DataFrame:
    """Add DAY_SPAN, which is null for series that need no splitting. Deduplicate if any day is a hot key."""
    day_key = [*key, "_day"]
    dated_bars = bars.withColumn("_day", date_of())
    long_series = lookup_join(
        dated_bars.select(*day_key, "ts"),
        materialize_with_stats(find_hot_keys(bars, key)),
        key,
        "left_semi",
    )
    day_counts = long_series.groupBy(*day_key).agg(
        expr("count(DISTINCT ts) AS n_bars"), expr("count(*) AS n_rows")
    )
    spans = _spans(day_counts, key)
    if not spans.filter(col("n_rows") > hot_key_rows(bars.sparkSession)).isEmpty():
        dated_bars = dated_bars.dropDuplicates([*day_key, "ts"])
    return lookup_join(dated_bars, spans.select(*day_key, DAY_SPAN), day_key).drop(
        "_day"
    )


def with_day_spans_from_counts(
    bars: DataFrame, key: list[str], days: DataFrame
) -> DataFrame:
    """Like `with_day_spans`, for deduplicated bars with precomputed ``n_bars`` per key and ``session_date``."""
    series_length = F.sum("n_bars").over(Window.partitionBy(*key))
    long_series = days.withColumn("length", series_length).filter(
        col("length") > hot_key_rows(bars.sparkSession)
    )
    spans = _spans(long_series.withColumnRenamed("session_date", "_day"), key)
    return lookup_join(
        bars.withColumn("_day", date_of()),
        spans.select(*key, "_day", DAY_SPAN),
        [*key, "_day"],
    ).drop("_day")


def _spans(days: DataFrame, key: list[str]) -> DataFrame:
    running_count = F.sum("n_bars").over(Window.partitionBy(*key).orderBy("_day"))
    span = struct(
        (running_count - col("n_bars")).alias("first"),
        (running_count - 1).alias("last"),
    )
    return materialize_with_stats(days.withColumn(DAY_SPAN, span))


def split_into_blocks(rows: DataFrame, lookback: int, warm_up: int) -> DataFrame:
    """Assign each row to a BLOCK and replicate it, with OWN false, into every later block whose overlap includes it."""
    block_size = get_block_size(rows.sparkSession)
    overlap = lookback + min(warm_up, block_size) + 1
    owner_block = expr(f"coalesce({DAY_SPAN}.first DIV {block_size}, 0)")
    last_block = expr(f"coalesce(({DAY_SPAN}.last + {overlap}) DIV {block_size}, 0)")
    is_owned = (col(BLOCK) == owner_block) & (
        col(OWN) if OWN in rows.columns else lit(True)
    )
    return rows.withColumn(
        BLOCK, explode(sequence(owner_block, last_block))
    ).withColumn(OWN, is_owned)


def wrong_starts(seams: DataFrame, key: list[str]) -> DataFrame:
    """Return the blocks whose entry state differs from ``_start``, the expected state after the bar at ``_after``.

    A block that left its state unchanged, e.g. during a long run of constant prices, is assumed to propagate
    any incoming state, so consecutive blocks of this kind are corrected together rather than one per pass.
    """
    block_window = Window.partitionBy(*key).orderBy(BLOCK)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    is_first_or_changed = isnull("_after") | (col(ENTRY) != col(STATE))
    return (
        seams.withColumn("_after", lag("ts").over(block_window))
        .withColumn(
            "_start",
            last(when(is_first_or_changed, col(STATE)), ignorenulls=True).over(
                preceding_window
            ),
        )
        .filter(col(ENTRY) != col("_start"))
        .select(*key, BLOCK, "_after", "_start")
    )


def fold_until_converged(
    blocks: DataFrame,
    key: list[str],
    recurrences: Sequence[Recurrence],
    fold_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Fold all blocks in parallel, then recompute those that did not start from the previous block's final state.

    Each pass corrects at least the first mismatched block of every series, and usually all of them. For series
    that do not converge after one pass, ``fold_fn`` is called with ``last_step=explore`` in place of the fold,
    and its output is used to predict their start states.
    """
    block_key = [*key, BLOCK]

    def get_boundary_states(df: DataFrame) -> DataFrame:
        return df.filter(isnotnull(STATE)).select(*block_key, "ts", ENTRY, STATE)

    def recompute_blocks(start_states: DataFrame) -> DataFrame:
        seeded = blocks.join(start_states, block_key).withColumn(
            STATE, expr("IF(ts = _after, _start, NULL)")
        )
        return fold_fn(seeded.drop("_after", "_start"))

    def upsert_blocks(
        existing: DataFrame, updated_keys: DataFrame, updates: DataFrame
    ) -> DataFrame:
        return existing.join(updated_keys, block_key, "left_anti").unionByName(updates)

    first_pass = materialize_with_stats(fold_fn(blocks))
    boundaries = get_boundary_states(first_pass)
    corrections = None
    routes = None
    while not (
        mismatches := materialize_with_stats(wrong_starts(boundaries, key))
    ).isEmpty():
        if corrections is not None:
            if routes is None:
                routes = materialize_with_stats(
                    fold_fn(
                        lookup_join(blocks, mismatches.select(*key), key, "left_semi"),
                        last_step=explore,
                    )
                )
            mismatches = materialize_with_stats(
                predict_start_states(
                    boundaries.join(routes, block_key), key, BLOCK, recurrences
                )
            )
        boundaries = checkpoint(
            upsert_blocks(
                boundaries,
                mismatches,
                get_boundary_states(recompute_blocks(mismatches)),
            )
        )
        corrections = (
            mismatches
            if corrections is None
            else materialize_with_stats(
                upsert_blocks(corrections, mismatches, mismatches)
            )
        )
    return (
        first_pass
        if corrections is None
        else upsert_blocks(first_pass, corrections, recompute_blocks(corrections))
    )
