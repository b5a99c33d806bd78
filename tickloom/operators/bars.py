"""Operators on OHLCV bars: resampling, daily bars, opening ranges, VWAP and latest bars.

A bar table has a key, ``ts``, ``open``, ``high``, ``low``, ``close`` and ``volume``. Rows with the same
key and ``ts`` are duplicates and count once. The number of distinct bars per series and day is bounded
by the number of timestamps in a day.
"""

from collections.abc import Mapping
from datetime import datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    expr,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    try_divide,
    unix_date,
    when,
)

from tickloom.functions import clock
from tickloom.functions.columns import Key, first_matching_label, names
from tickloom.market import SESSION_CLOSE, SESSION_OPEN
from tickloom.operators.skew import Census, repartition_by_size
from tickloom.sources.scratch import materialize_with_stats

INSTRUMENT = "instrument_token"
PRICES = ("open", "high", "low", "close")
HAS_ALL_PRICES = " AND ".join(f"{price} IS NOT NULL" for price in PRICES)

OPENING_RANGE_END = time(9, 30)


def complete(bars: DataFrame) -> DataFrame:
    """Return the bars whose four OHLC prices are all non-null."""
    return bars.filter(HAS_ALL_PRICES)


def count_rows_per_day(bars: DataFrame, key: Key = INSTRUMENT) -> Census:
    """Count the rows per series and day. Only heavy duplication can make one of these groups a hot key."""
    return Census.of(bars, *names(key), clock.date_of())


def summarise_days(
    bars: DataFrame, *aggregates: Column, key: Key = INSTRUMENT
) -> tuple[DataFrame, Census]:
    """Return materialized aggregates per series and ``session_date``, plus `count_rows_per_day` from the same scan."""
    grouped = bars.groupBy(*names(key), clock.date_of().alias("session_date"))
    daily_stats = materialize_with_stats(
        grouped.agg(F.count("*").alias("count"), *aggregates)
    )
    return daily_stats.drop("count"), Census.of_counts(daily_stats)


def deduplicate_if_skewed(
    bars: DataFrame, day_counts: Census, key: Key = INSTRUMENT
) -> DataFrame:
    """Deduplicate the bars only if a day is too large for one task, since doing so costs an extra shuffle."""
    return bars.dropDuplicates([*names(key), "ts"]) if day_counts.has_hot_key else bars


def partition_by_day(
    bars: DataFrame, key: Key = INSTRUMENT, census: Census | None = None
) -> DataFrame:
    """Deduplicate the bars, add ``session_date`` and repartition so that per-day operations need no further shuffle.

    Passing a per-series or per-day ``census`` with no hot keys avoids counting the rows again.
    """
    day_key = [*names(key), "session_date"]
    day_counts = (
        census if census and not census.has_hot_key else count_rows_per_day(bars, key)
    )
    dated_bars = deduplicate_if_skewed(bars, day_counts, key).withColumn(
        "session_date", clock.date_of()
    )
    return repartition_by_size(
        dated_bars.repartition(*day_key), day_counts.total, *day_key
    ).dropDuplicates([*day_key, "ts"])


def price_aggregates() -> list[Column]:
    """Return OHLC aggregate expressions that ignore nulls and are unaffected by duplicates."""
    return [
        expr("min_by(open, IF(open IS NULL, NULL, ts)) AS open"),
        expr("max(high) AS high"),
        expr("min(low) AS low"),
        expr("max_by(close, IF(close IS NULL, NULL, ts)) AS close"),
    ]


def volume_aggregate() -> Column:
    return expr("coalesce(sum(volume), 0) AS volume")


def daily_bars(bars: DataFrame, key: Key = INSTRUMENT) -> DataFrame:
    """Aggregate to one bar per series and date, dropping dates that are missing an OHLC price."""
    return complete(
        partition_by_day(bars, key)
        .groupBy(*names(key), "session_date")
        .agg(*price_aggregates(), volume_aggregate())
    )


def resample(
    bars: DataFrame, periods: Mapping[int, int], key: Key = INSTRUMENT
) -> DataFrame:
    """Downsample bars to several periods at once; ``periods`` maps each length to its offset, in minutes.

    Bins are labelled by their start time, anchored at the series' first midnight plus the offset, and
    continue across day boundaries. Bins that are missing an OHLC price are dropped.
    """
    key = names(key)
    if any(clock.DAY % (period * clock.MINUTE) for period in periods):
        days, census = summarise_days(bars, key=key)
        first_days = days.withColumn(
            "first_day", F.min("session_date").over(Window.partitionBy(*key))
        )
        partitioned = partition_by_day(bars, key, census).join(
            first_days, [*key, "session_date"]
        )
        origin = unix_date("first_day").cast("bigint") * clock.DAY
    else:
        census = count_rows_per_day(bars, key)
        partitioned = partition_by_day(bars, key, census)
        origin = lit(0)
    periods_sql = ", ".join(
        f"struct({period} AS period_minutes, {offset} AS shift)"
        for period, offset in periods.items()
    )
    epoch_second = col("second")
    offset_in_bin = pmod(
        epoch_second - origin - col("shift") * clock.MINUTE,
        col("period_minutes") * clock.MINUTE,
    )
    # Pre-aggregate within the existing day partitions. Only bins that span midnight have multiple partial aggregates.
    partial_bins = (
        partitioned.withColumn("second", clock.epoch_seconds("ts"))
        .selectExpr("*", f"inline(array({periods_sql}))")
        .groupBy(
            *key,
            "session_date",
            "period_minutes",
            (epoch_second - offset_in_bin).alias("start"),
        )
        .agg(*price_aggregates(), volume_aggregate())
        .withColumnRenamed("session_date", "ts")
    )
    bin_key = [*key, "period_minutes", "start"]
    bins = (
        repartition_by_size(partial_bins, census.total, *bin_key)
        .groupBy(*bin_key)
        .agg(*price_aggregates(), volume_aggregate())
    )
    bin_start = clock.from_epoch_seconds("start").alias("ts")
    return complete(bins).select(*key, "period_minutes", bin_start, *PRICES, "volume")


def _range_price_aggregates() -> list[Column]:
    """Return OHLC aggregates that, unlike ``price_aggregates``, use the first open and last close even if null."""
    sql_exprs = (
        "min_by(open, ts) AS open",
        "max(high) AS high",
        "min(low) AS low",
        "max_by(close, ts) AS close",
    )
    return [expr(sql) for sql in sql_exprs]


def _is_time_between(start: time, end: time) -> Column:
    return clock.second_of_day().between(clock.seconds(start), clock.seconds(end))


def price_range_between(
    bars: DataFrame, start: datetime, end: datetime, key: Key = INSTRUMENT
) -> DataFrame:
    """Return each series' OHLC prices between two timestamps, inclusive."""
    bars_in_range = bars.filter(
        col("ts").between(
            clock.timestamp_ntz_literal(start), clock.timestamp_ntz_literal(end)
        )
    )
    return (
        bars_in_range.groupBy(*names(key))
        .agg(*_range_price_aggregates())
        .withColumn("range_end", clock.timestamp_ntz_literal(end))
    )


def opening_range(
    bars: DataFrame,
    start: time = SESSION_OPEN,
    end: time = OPENING_RANGE_END,
    key: Key = INSTRUMENT,
) -> DataFrame:
    """Return each day's OHLC prices between two times of day, inclusive."""
    by_day = bars.filter(_is_time_between(start, end)).groupBy(
        *names(key), clock.date_of().alias("session_date")
    )
    return by_day.agg(*_range_price_aggregates()).withColumn(
        "range_end", clock.at_time("session_date", end)
    )


def opening_range_breakouts(
    bars: DataFrame, end: time = OPENING_RANGE_END, key: Key = INSTRUMENT
) -> DataFrame:
    """Return each day's first close outside its opening range, and its last close of the session."""
    day_key = [*names(key), "session_date"]
    in_opening_period = _is_time_between(SESSION_OPEN, end)
    close = col("close")
    day_window = Window.partitionBy(*day_key)
    bars_with_range = partition_by_day(
        bars.filter(clock.is_time_between("ts", SESSION_OPEN, SESSION_CLOSE)), key
    ).withColumns(
        {
            "range_high": F.max(when(in_opening_period, col("high"))).over(day_window),
            "range_low": F.min(when(in_opening_period, col("low"))).over(day_window),
            "later_ts": when(~in_opening_period & close.isNotNull(), col("ts")),
        }
    )
    outside_range_ts = expr(
        "IF(close > range_high OR close < range_low, later_ts, NULL)"
    )
    breakout_close = min_by(close, outside_range_ts)
    direction = first_matching_label(
        {"up": breakout_close > F.max("range_high"), "down": breakout_close.isNotNull()}
    )
    return (
        bars_with_range.filter("range_high IS NOT NULL AND range_low IS NOT NULL")
        .groupBy(*day_key)
        .agg(
            F.max("range_high").alias("range_high"),
            F.min("range_low").alias("range_low"),
            direction.alias("direction"),
            F.min(outside_range_ts).alias("breakout_ts"),
            breakout_close.alias("breakout_close"),
            max_by(close, "later_ts").alias("last_close"),
        )
    )


def with_vwap(
    bars: DataFrame, key: Key = INSTRUMENT, census: Census | None = None
) -> DataFrame:
    """Add ``session_date`` and ``vwap``, the day's running volume-weighted average close.

    ``vwap`` is null for bars with a null close or volume, and while the day's cumulative volume is zero.
    """
    running_window = (
        Window.partitionBy(*names(key), "session_date")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turnover = expr("close * volume")
    vwap = try_divide(
        F.sum(turnover).over(running_window), F.sum("volume").over(running_window)
    )
    return partition_by_day(bars, key, census).withColumn(
        "vwap", when(turnover.isNotNull(), vwap)
    )


def get_latest_rows(df: DataFrame, count: int, key: Key = INSTRUMENT) -> DataFrame:
    """Return the rows at each series' latest ``count`` distinct timestamps.

    Spark also applies the rank limit before the shuffle, so each task shuffles only a few rows per series.
    """
    recency_rank = dense_rank().over(
        Window.partitionBy(*names(key)).orderBy(desc("ts"))
    )
    return (
        df.withColumn("_place", recency_rank)
        .filter(f"_place <= {count}")
        .drop("_place")
    )


def last_bars(bars: DataFrame, count: int = 4, key: Key = INSTRUMENT) -> DataFrame:
    """Return each series' latest ``count`` bars, with a zero-based ``bars_back`` index and ``prev_close``."""
    latest_first_window = Window.partitionBy(*names(key)).orderBy(desc("ts"))
    return (
        get_latest_rows(
            deduplicate_if_skewed(bars, count_rows_per_day(bars, key), key),
            count + 1,
            key,
        )
        .dropDuplicates([*names(key), "ts"])
        .withColumn("bars_back", row_number().over(latest_first_window) - 1)
        .withColumn("prev_close", lead("close").over(latest_first_window))
        .filter(f"bars_back < {count}")
        .select(*names(key), "bars_back", "ts", *PRICES, "volume", "prev_close")
    )
