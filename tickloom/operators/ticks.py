"""Aggregate ticks into minute bars, last prices and traded volume.

Ticks are only aggregated, never sorted, so partial aggregation shrinks high-volume instruments before the shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
)

from tickloom.functions import clock
from tickloom.functions.columns import first_matching_label
from tickloom.functions.prices import floor_to_tick
from tickloom.market import SESSION_OPEN
from tickloom.operators.bars import INSTRUMENT, PRICES
from tickloom.operators.joins import lookup_join

BAR_COLUMNS = (INSTRUMENT, "ts", "tradingsymbol", *PRICES, "volume")
MERGEABLE_COLUMNS = (*BAR_COLUMNS, "first_seq", "last_seq")

# A tick is late if its event and arrival times differ by more than this many seconds. Finalized bars do not wait for it.
MAX_TICK_DELAY = 120


def is_late() -> Column:
    return F.expr(
        f"abs(received_at - exchange_timestamp) > INTERVAL '{MAX_TICK_DELAY}' SECOND"
    )


def is_after_open() -> Column:
    """Check whether a tick's timestamp is at or after the open on its arrival date. Earlier timestamps are stale."""
    return col("exchange_timestamp") >= clock.at_time("received_at", SESSION_OPEN)


def tick_drop_conditions() -> dict[str, Column]:
    """Return the conditions that exclude a known instrument's tick from bars, keyed by drop reason."""
    return {
        "no_price": isnull("last_price"),
        "no_time": isnull("exchange_timestamp"),
        "before_open": ~is_after_open(),
    }


def tick_price_aggregates() -> list[Column]:
    """Return OHLC aggregates floored to the tick size. Open and close follow arrival order, not exchange time."""
    price_exprs = (
        "min_by(last_price, seq)",
        "max(last_price)",
        "min(last_price)",
        "max_by(last_price, seq)",
    )
    return [
        floor_to_tick(F.expr(expr)).alias(name)
        for name, expr in zip(PRICES, price_exprs)
    ]


def aggregate_ticks_by_minute(
    ticks: DataFrame,
    instruments: DataFrame,
    timely_only: bool = False,
    by_arrival_date: bool = False,
) -> DataFrame:
    """Aggregate all ticks into minute bars and dropped-tick counts in one pass.

    Rows with a null ``drop_reason`` are minute bars, whose volume is the maximum of the feed's cumulative daily volume.
    The other rows count dropped ticks per instrument and day in ``n_ticks``. With ``by_arrival_date``,
    a minute whose ticks arrived on several dates has one row per ``arrival_date``.
    """
    bucket_ts = F.expr("IF(fault IS NULL, exchange_timestamp, date(received_at))")
    labeled = ticks.withColumn(
        "fault",
        first_matching_label(
            tick_drop_conditions() | ({"late": is_late()} if timely_only else {})
        ),
    )
    arrival_cols = (
        [clock.date_of("received_at").alias("arrival_date")] if by_arrival_date else []
    )
    by_minute = labeled.groupBy(
        INSTRUMENT,
        "fault",
        clock.time_bucket_index(bucket_ts, clock.MINUTE).alias("minute"),
        *arrival_cols,
    )
    aggregated = by_minute.agg(
        *tick_price_aggregates(),
        F.expr("max(volume) AS volume"),
        F.expr("min(seq) AS first_seq"),
        F.expr("max(seq) AS last_seq"),
        F.expr("count(*) AS n_ticks"),
    )
    enriched = lookup_join(
        aggregated, instruments.select(INSTRUMENT, "tradingsymbol"), INSTRUMENT
    )
    minute_start = clock.from_epoch_seconds(col("minute") * clock.MINUTE)
    return enriched.withColumns(
        {
            "ts": minute_start,
            "session_date": clock.date_of(minute_start),
            "drop_reason": F.expr("IF(tradingsymbol IS NULL, 'unknown_token', fault)"),
        }
    ).drop("minute", "fault")


def to_mergeable_bars(minutes: DataFrame) -> DataFrame:
    """Select the bars from ``aggregate_ticks_by_minute`` output, with the sequence numbers needed to merge more ticks."""
    return minutes.filter("drop_reason IS NULL").select(*MERGEABLE_COLUMNS)


def merge_bars(*bar_dfs: DataFrame) -> DataFrame:
    """Merge ``to_mergeable_bars`` outputs by instrument and minute. The merge is idempotent."""
    all_bars = reduce(
        lambda acc, df: acc.union(df),
        (bars.select(*MERGEABLE_COLUMNS) for bars in bar_dfs),
    )
    merged = all_bars.groupBy(INSTRUMENT, "ts").agg(
        F.expr("max_by(tradingsymbol, last_seq) AS tradingsymbol"),
        F.expr("min_by(open, first_seq) AS open"),
        F.expr("max(high) AS high"),
        F.expr("min(low) AS low"),
        F.expr("max_by(close, last_seq) AS close"),
        F.expr("max(volume) AS volume"),
        F.expr("min(first_seq) AS first_seq"),
        F.expr("max(last_seq) AS last_seq"),
    )
    return merged.select(*MERGEABLE_COLUMNS)


def finalize_bars(bars: DataFrame) -> DataFrame:
    """Convert ``to_mergeable_bars`` output to regular bars. Null volume, as for indices, is filled with 0."""
    return bars.select(*BAR_COLUMNS).fillna(0, "volume")


def dropped_ticks(minutes: DataFrame) -> DataFrame:
    """Count the ticks excluded from bars, per date and drop reason."""
    dropped = minutes.filter("drop_reason IS NOT NULL")
    return dropped.groupBy("session_date", "drop_reason").agg(
        F.sum("n_ticks").alias("n_ticks")
    )


def tick_bars(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build one-minute bars for all known instruments, with prices floored to the tick size. Includes late ticks."""
    return finalize_bars(
        to_mergeable_bars(aggregate_ticks_by_minute(ticks, instruments))
    )


def last_prices(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each known instrument's latest priced tick by arrival order, regardless of exchange time."""
    latest_ticks = (
        ticks.filter("last_price IS NOT NULL")
        .groupBy(INSTRUMENT)
        .agg(
            floor_to_tick(max_by("last_price", "seq")).alias("ltp"),
            F.expr("max(seq) AS seq"),
            F.expr("max_by(exchange_timestamp, seq) AS exchange_timestamp"),
        )
    )
    return instruments.select(INSTRUMENT, "tradingsymbol").join(
        latest_ticks, INSTRUMENT
    )


def traded_volume(ticks: DataFrame) -> DataFrame:
    """Compute the volume traded per minute from the feed's cumulative daily volume, ignoring decreases."""
    minutes = (
        ticks.filter(isnotnull("volume") & is_after_open())
        .groupBy(
            INSTRUMENT,
            clock.time_bucket_index("exchange_timestamp", clock.MINUTE).alias("minute"),
        )
        .agg(F.max("volume").alias("volume"))
        .withColumn("ts", clock.from_epoch_seconds(col("minute") * clock.MINUTE))
    )
    return with_traded_volume(minutes).select(INSTRUMENT, "ts", "day_volume", "traded")


def with_traded_volume(minutes: DataFrame) -> DataFrame:
    """Add ``day_volume``, the running maximum of the feed's cumulative daily ``volume``, and its increase ``traded``."""
    day_window = Window.partitionBy(INSTRUMENT, clock.date_of()).orderBy("ts")
    previous_max = F.max("volume").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_max = greatest("volume", "_before")
    volume_cols = {
        "day_volume": running_max,
        "traded": running_max - coalesce("_before", lit(0)),
    }
    return (
        minutes.withColumn("_before", previous_max)
        .withColumns(volume_cols)
        .drop("_before")
    )
