"""Queries that compute technical indicators and pivot levels from each instrument's minute bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lit

from tickloom.functions.clock import date_of
from tickloom.jobs.bar_archive import BarArchive
from tickloom.jobs.indicator_store import refresh_indicators, standard_indicators
from tickloom.operators import indicators as ta
from tickloom.operators import pivots, research, screens
from tickloom.operators.bars import PRICES, complete
from tickloom.operators.series import Indicator, with_indicators
from tickloom.sources.store import Store
from tickloom.sources.tables import read_table

# Standard indicator columns that the built-in queries drop from their output.
_DERIVABLE = ("mid_band", "signal_line", "histogram", "ha_high", "ha_low")


def _compute_on_all_bars(
    spark: SparkSession, data_dir: str, *indicators: Indicator
) -> DataFrame:
    return with_indicators(
        read_table(spark, data_dir, "minute_bars"), *indicators, keep=()
    )


def _compute_on_complete_bars(
    spark: SparkSession, data_dir: str, *indicators: Indicator
) -> DataFrame:
    return with_indicators(
        complete(read_table(spark, data_dir, "minute_bars")), *indicators, keep=()
    )


def _compute_pivots(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    return pivots.with_pivots(read_table(spark, data_dir, "minute_bars"), family).drop(
        *PRICES, "volume"
    )


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar simple moving average (SMA) of the close."""
    return _compute_on_all_bars(spark, data_dir, ta.sma(14))


def ema_rma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar EMA and Wilder moving average (RMA) of the close, forward-filled across null closes."""
    return _compute_on_all_bars(spark, data_dir, ta.ema(14), ta.rma(14))


def wma_hma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar linearly weighted (WMA) and Hull (HMA) moving averages of the close."""
    return _compute_on_all_bars(spark, data_dir, ta.wma(14), ta.hma(14))


def smma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar smoothed moving average (SMMA) of the close, seeded with an SMA."""
    return _compute_on_complete_bars(spark, data_dir, ta.smma(14))


def bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands two sample standard deviations above and below the 20-bar SMA of the close."""
    return _compute_on_all_bars(spark, data_dir, ta.bollinger(20, 2))


def donchian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar Donchian channel: the highest high, the lowest low and their midpoint."""
    return _compute_on_all_bars(spark, data_dir, ta.donchian(20))


def close_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar rolling maximum and minimum of the close, and the close lagged by 14 bars."""
    highest = ta.rolling_max(14, "close", "highest_close")
    lowest = ta.rolling_min(14, "close", "lowest_close")
    return _compute_on_all_bars(
        spark, data_dir, highest, lowest, ta.shift(14, name="earlier_close")
    )


def alligator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Williams Alligator: three SMMAs of the mid price, each shifted forward."""
    return _compute_on_complete_bars(spark, data_dir, ta.alligator())


def fractal_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support and resistance from the last five fractal lows and highs."""
    return _compute_on_complete_bars(spark, data_dir, ta.fractal_bands(5))


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI)."""
    return _compute_on_complete_bars(spark, data_dir, ta.rsi(14))


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range and the 14-bar average true range (ATR) with Wilder smoothing."""
    return _compute_on_complete_bars(spark, data_dir, ta.true_range(), ta.atr(14))


def supertrend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Supertrend line, which trails the mid price by three ATRs, and its direction."""
    return _compute_on_complete_bars(spark, data_dir, ta.supertrend(14, 3))


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram with periods 12, 26 and 9."""
    return _compute_on_complete_bars(spark, data_dir, ta.macd(12, 26, 9))


def adx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed 14-bar average directional index (ADX)."""
    return _compute_on_complete_bars(spark, data_dir, ta.adx(14, 14))


def stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar stochastic oscillator, with %K and %D each smoothed over 3 bars."""
    return _compute_on_complete_bars(spark, data_dir, ta.stochastic(14, 3, 3))


def stoch_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar stochastic RSI, with %K and %D each smoothed over 3 bars."""
    return _compute_on_complete_bars(spark, data_dir, ta.stoch_rsi(14, 3, 3))


def heikin_ashi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Heikin-Ashi candles with a tick size of 0.05."""
    return _compute_on_complete_bars(spark, data_dir, ta.heikin_ashi())


def pivot_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the central pivot range, five support levels and five resistance levels for each bar."""
    return _compute_pivots(spark, data_dir, "standard")


def pivot_classic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classic pivot levels for each bar, spaced by the previous day's range."""
    return _compute_pivots(spark, data_dir, "classic")


def pivot_demark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DeMark pivot levels for each bar, based on the day's open relative to the previous close."""
    return _compute_pivots(spark, data_dir, "demark")


def pivot_woodie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Woodie pivot levels for each bar, giving double weight to the current day's open."""
    return _compute_pivots(spark, data_dir, "woodie")


def pivot_fibonacci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pivot levels for each bar at Fibonacci ratios of the previous day's range."""
    return _compute_pivots(spark, data_dir, "fibonacci")


def pivot_camarilla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Camarilla pivot levels for each bar, centered on the previous day's close."""
    return _compute_pivots(spark, data_dir, "camarilla")


def pivot_level_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the touch count and first and last touch time of each standard pivot level, per instrument and day."""
    return pivots.level_touches(read_table(spark, data_dir, "minute_bars"))


def indicator_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten instruments by RSI among those that close in an uptrend and above VWAP."""
    return screens.strongest_uptrends(read_table(spark, data_dir, "minute_bars"), 10)


def multi_timeframe_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Supertrend of the latest closed five-minute and hourly bars as of each minute bar."""
    return screens.higher_timeframe_trends(
        read_table(spark, data_dir, "minute_bars"), {5: 0, 60: 15}
    )


def trend_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run of bars with the same Supertrend direction, with its price range and P&L in points."""
    return research.trend_legs(read_table(spark, data_dir, "minute_bars"))


def indicator_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rank correlation of four indicators with 1-, 5- and 15-bar forward returns."""
    return research.indicator_rank_correlations(
        read_table(spark, data_dir, "minute_bars")
    )


def archive_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two overlapping batches into a bar archive, then compute the standard indicators without a shuffle."""
    bars = read_table(spark, data_dir, "minute_bars")
    latest_date = lit(bars.agg(date_of(F.max("ts"))).first()[0]).cast("date")
    archive = BarArchive(Store.scratch(spark)).add(bars.filter(date_of() < latest_date))
    archive.add(bars.filter(date_of() >= date_sub(latest_date, 1)))
    return (
        archive.series(complete_only=True)
        .compute(*standard_indicators(), keep=())
        .rows.drop(*_DERIVABLE)
    )


def indicator_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator table after a backfill, an incremental run for the latest date, and a rerun of that date."""
    bars = read_table(spark, data_dir, "minute_bars")
    store = Store.scratch(spark)
    latest_date = lit(bars.agg(date_of(F.max("ts"))).first()[0])
    refresh_indicators(bars.filter(date_of() < latest_date), store)
    refresh_indicators(bars.filter(date_of() == latest_date), store)
    indicator_table = refresh_indicators(bars.filter(date_of() == latest_date), store)
    return indicator_table.read().drop("session_date", *_DERIVABLE)
