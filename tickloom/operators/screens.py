"""Views that combine several indicators: a daily screen and higher-timeframe trends."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, row_number, struct, when

from tickloom.functions import clock
from tickloom.functions.columns import alias_columns
from tickloom.functions.prices import PRICE_TOLERANCE
from tickloom.operators import indicators
from tickloom.operators.bars import (
    INSTRUMENT,
    partition_by_day,
    complete,
    count_rows_per_day,
    resample,
    with_vwap,
)
from tickloom.operators.joins import as_of_join
from tickloom.operators.series import Series
from tickloom.operators.skew import Census
from tickloom.sources.scratch import checkpoint


def _get_end_of_day_values(df: DataFrame, *columns: str) -> DataFrame:
    by_day = df.groupBy(INSTRUMENT, "session_date")
    return by_day.agg(*(max_by(name, "ts").alias(name) for name in columns))


def strongest_uptrends(bars: DataFrame, count: int = 10) -> DataFrame:
    """Return each date's top ``count`` instruments by RSI among those that close in an uptrend and above VWAP."""
    census = Census.of(bars, INSTRUMENT)
    trends = (
        Series.of(complete(bars), census=census)
        .compute(indicators.rsi(), indicators.supertrend(), keep=())
        .rows
    )
    trends = trends.withColumns(
        {"session_date": clock.date_of(), "rising": col("direction") == "up"}
    )
    vwap_bars = complete(with_vwap(bars, census=census))
    rank_window = Window.partitionBy("session_date").orderBy(
        F.round("rsi", 6).desc(), INSTRUMENT
    )
    return (
        _get_end_of_day_values(trends, "rsi", "rising")
        .join(
            _get_end_of_day_values(vwap_bars, "ts", "close", "vwap"),
            [INSTRUMENT, "session_date"],
        )
        .filter(f"rising AND rsi IS NOT NULL AND close - vwap > {PRICE_TOLERANCE}")
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {count}")
        .select("session_date", "place", INSTRUMENT, "ts", "close", "rsi", "vwap")
    )


def higher_timeframe_trends(bars: DataFrame, periods: Mapping[int, int]) -> DataFrame:
    """Return the last completed n-minute bar's supertrend for each distinct bar, as ``line_<n>`` and ``direction_<n>``.

    See ``resample`` for ``periods``. There is no lookahead: no row uses prices from its own timestamp or later.
    """
    resampled = Series.of(
        checkpoint(resample(bars, periods)),
        [INSTRUMENT, "period_minutes"],
        has_repeats=False,
    )
    period_minutes = col("period_minutes")
    trend = struct("line", "direction")
    trends = {
        f"trend_{period}": when(period_minutes == period, trend) for period in periods
    }
    completed = resampled.compute(indicators.supertrend(), keep=()).rows.select(
        INSTRUMENT,
        clock.add_seconds("ts", period_minutes * clock.MINUTE).alias("ts"),
        *alias_columns(trends),
    )
    census = count_rows_per_day(bars)
    bar_times = partition_by_day(bars.select(INSTRUMENT, "ts"), census=census).drop(
        "session_date"
    )
    joined = as_of_join(
        bar_times,
        checkpoint(completed),
        INSTRUMENT,
        "ts",
        list(trends),
        n_rows=census.total,
    )
    fields = [
        f"trend_{period}.{field} AS {field}_{period}"
        for period in periods
        for field in ("line", "direction")
    ]
    return joined.selectExpr(INSTRUMENT, "ts", *fields)
