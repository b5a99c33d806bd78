"""Detect feed gaps: periods of the trading session in which a subscribed future has no ticks."""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickloom.functions import clock
from tickloom.functions.clock import DAY, MICROS_PER_SECOND
from tickloom.market import SESSION_CLOSE, SESSION_OPEN
from tickloom.operators.bars import INSTRUMENT
from tickloom.sources.scratch import materialize_with_stats
from tickloom.sources.store import Store
from tickloom.streaming.job import Stage
from tickloom.streaming.windows import WindowLogJob

_OPEN, _CLOSE = map(clock.seconds, (SESSION_OPEN, SESSION_CLOSE))
_MAX_TIMESTAMP = 2**63 - 1

# Feed-wide events are fanned out across this many watchlist shards, so no single task has to join every symbol.
_NUM_SHARDS = 64


def _detect_feed_gaps(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState, longest: int
) -> Iterator[pd.DataFrame]:
    """Yield one symbol's feed gaps. Its state, the last-seen timestamp, is kept from session open to close."""
    last_seen = state.get[0] if state.exists else None
    intervals = []
    events = pd.concat(frames).sort_values(["first", "is_tick"])
    for first, last, seq, is_tick in zip(
        *(events[name].tolist() for name in ("first", "last", "seq", "is_tick"))
    ):
        if last_seen is not None and first >= (
            close := last_seen
            - last_seen % (DAY * MICROS_PER_SECOND)
            + _CLOSE * MICROS_PER_SECOND
        ):
            intervals.append((last_seen, close, None))
            last_seen = None
        if is_tick and last_seen is not None:
            intervals.append((last_seen, first, seq))
            last_seen = last
        elif (
            not is_tick
            and first % (DAY * MICROS_PER_SECOND) == _OPEN * MICROS_PER_SECOND
        ):
            last_seen = first
    if last_seen is None:
        state.remove()
    else:
        state.update((last_seen,))
    if gaps := [
        (*key, start, end, seq)
        for start, end, seq in intervals
        if end - start > longest * MICROS_PER_SECOND
    ]:
        yield pd.DataFrame(
            gaps,
            columns=["symbol", INSTRUMENT, "start", "end", "resumed_seq"],
            dtype=object,
        )


class FeedGapDetector(WindowLogJob):
    """Appends each tick gap of more than ``longest`` seconds to ``feed_silences`` once its end is confirmed.

    Ticks are aggregated to one row per symbol and second, with a ``max_delay``-second watermark for out-of-order files.
    Later ticks are reported in `dropped`. A date is a trading day if any instrument ticks during session hours.
    """

    name, source = "feed_silences", "ticks"
    width = 1
    window_schema = (
        "symbol string, instrument_token bigint, first bigint, last bigint, seq bigint"
    )
    schema = """
        symbol string, silent_from timestamp_ntz, silent_until timestamp_ntz, instrument_token bigint, seconds double,
        resumed_seq bigint"""

    def __init__(
        self,
        store: Store,
        subscriptions: DataFrame,
        longest: int = 180,
        max_delay: int = 120,
    ):
        if longest < self.width:
            raise ValueError("a silence must last more than a second")
        super().__init__(store)
        self.longest, self.delay = longest, max_delay
        self.watched = materialize_with_stats(
            subscriptions.select("symbol", INSTRUMENT)
        )

    def summarise(self, stream: DataFrame) -> DataFrame:
        """Aggregate in-session ticks per second and subscribed symbol, plus a feed-wide row with a null symbol."""
        is_watched = isnotnull("symbol") & clock.is_time_between(
            "received_at", SESSION_OPEN, SESSION_CLOSE
        )
        grouping_keys = F.slice(
            array(lit(None), struct("symbol", INSTRUMENT)),
            1,
            is_watched.cast("int") + 1,
        )
        arrivals = stream.join(self.watched, INSTRUMENT, "left").select(
            clock.epoch_seconds("received_at").alias("second"),
            clock.epoch_micros("received_at").alias("arrival"),
            "seq",
            explode(grouping_keys).alias("sender"),
        )
        agg_exprs = map(
            expr, ("min(arrival) AS first", "max(arrival) AS last", "min(seq) AS seq")
        )
        key = [f"sender.{name}" for name in self.watched.columns]
        return self.in_windows(
            self.watermarked(arrivals),
            key,
            *agg_exprs,
            expr("count_if(sender IS NULL) AS n_rows"),
        )

    def count(self, batch: DataFrame) -> DataFrame:
        by_second = batch.groupBy(clock.epoch_seconds("received_at").alias("second"))
        return by_second.agg(
            expr("string(NULL) AS drop_reason"), F.count("*").alias("n_rows")
        )

    def stages(self, stream: DataFrame, is_last: bool) -> Iterator[Stage]:
        yield from super().stages(stream, is_last)
        if is_last:
            self.send_notice(
                self.store.spark.sql(f"SELECT {_MAX_TIMESTAMP}L AS first"), topic="ends"
            )
        windows = self.follow_windows()
        symbol_ticks = windows.selectExpr(
            *self.watched.columns, "first", "last", "seq", "true AS is_tick"
        ).dropna()
        gaps = (
            symbol_ticks.unionByName(self._turns_of_the_day(windows))
            .groupBy("symbol", INSTRUMENT)
            .applyInPandasWithState(
                partial(_detect_feed_gaps, longest=self.longest),
                outputStructType="symbol string, instrument_token bigint, start bigint, end bigint, resumed_seq bigint",
                stateStructType="heard bigint",
                outputMode="append",
                timeoutConf=GroupStateTimeout.NoTimeout,
            )
        )
        start, end = map(clock.from_epoch_micros, ("start", "end"))
        time_cols = {
            "silent_from": start,
            "silent_until": end,
            "seconds": expr(f"(end - start) / {MICROS_PER_SECOND}"),
        }
        output_df = gaps.withColumns(
            {**time_cols, "session_date": clock.date_of(start)}
        ).drop("start", "end")
        yield [self.to_log(output_df, self.name, "symbols")]

    def _turns_of_the_day(self, windows: DataFrame) -> DataFrame:
        """Emit one marker per symbol when the feed reaches midnight, session open, session close or end of input."""
        time_of_day = pmod("second", lit(DAY))
        boundary = (
            col("second")
            - time_of_day
            + when(time_of_day >= _CLOSE, _CLOSE)
            .when(time_of_day >= _OPEN, _OPEN)
            .otherwise(0)
        )
        boundaries = windows.where("symbol IS NULL").select(
            timestamp_seconds(boundary).alias("turn")
        )
        markers = (
            boundaries.withWatermark("turn", "1 day")
            .dropDuplicates()
            .select(unix_micros("turn").alias("first"))
        )
        markers = markers.union(self.notices("first bigint", "ends"))
        sharded = markers.withColumn(
            "shard", explode(expr(f"sequence(0, {_NUM_SHARDS - 1})"))
        )
        symbol_markers = sharded.join(
            self.watched.withColumn(
                "shard", expr(f"pmod(hash(symbol), {_NUM_SHARDS})")
            ),
            "shard",
        )
        return symbol_markers.selectExpr(
            *self.watched.columns,
            "first",
            "first AS last",
            "0L AS seq",
            "false AS is_tick",
        )

    def result(self) -> DataFrame:
        return self.store.table(self.name).read(self.schema)
