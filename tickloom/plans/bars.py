"""Queries that build, resample and validate OHLCV bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import trading_day, vendor_candles
from tickloom.operators import bars, candles, quality, ticks
from tickloom.plans import RUN_DATE
from tickloom.sources.store import Store
from tickloom.sources.tables import Inputs, read_table


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate recorded ticks into one-minute bars, with prices floored to the 0.05 tick size."""
    inputs = Inputs(spark, data_dir)
    return trading_day.store_tick_bars(
        inputs["ticks"], inputs["instruments"], Store.scratch(spark)
    )


def tick_traded_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive per-minute traded volume from the feed's cumulative daily volume."""
    return ticks.traded_volume(read_table(spark, data_dir, "ticks"))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample minute bars to five-minute, seven-minute and session-aligned hourly bars."""
    return bars.resample(
        read_table(spark, data_dir, "minute_bars"), {5: 0, 7: 0, 60: 15}
    )


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minute bars into daily bars."""
    return bars.daily_bars(read_table(spark, data_dir, "minute_bars"))


def opening_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 09:15 to 09:30 price range per instrument and day."""
    return bars.opening_range(read_table(spark, data_dir, "minute_bars"))


def opening_range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's first close outside the opening range, along with the session's last close."""
    return bars.opening_range_breakouts(read_table(spark, data_dir, "minute_bars"))


def vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative intraday VWAP from close prices."""
    return bars.with_vwap(read_table(spark, data_dir, "minute_bars")).select(
        bars.INSTRUMENT, "ts", "vwap"
    )


def last_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest four complete bars per instrument, each with its previous close."""
    return bars.last_bars(bars.complete(read_table(spark, data_dir, "minute_bars")))


def candle_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the vendor's raw candles, filter to session hours and apply corrections."""
    return vendor_candles.ingest_candles(
        read_table(spark, data_dir, "raw_candles"), Store.scratch(spark)
    )


def trading_calendar(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a calendar of sequentially numbered trading days up to the run date."""
    return vendor_candles.write_calendar(
        read_table(spark, data_dir, "raw_candles"), Store.scratch(spark), run_date
    )


def resample_fill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Resample vendor candles to five minutes and forward-fill gaps within session hours on trading days."""
    raw_candles = read_table(spark, data_dir, "raw_candles")
    minute_candles = candles.accepted_candles(
        candles.validate_candles(raw_candles.filter("resolution = 'minute'"))
    )
    return candles.fill_gaps(
        candles.resample_candles(minute_candles, 5),
        5,
        candles.trading_calendar(raw_candles, run_date),
    )


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, invalid bars and gaps in the stored history per instrument and day."""
    return quality.audit_bars(read_table(spark, data_dir, "minute_bars"))


def history_live_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bars built from ticks with the broker's historical bars over their overlapping time range."""
    inputs = Inputs(spark, data_dir)
    return quality.reconcile(
        inputs["minute_bars"], ticks.tick_bars(inputs["ticks"], inputs["instruments"])
    )


def tick_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tick latency percentiles per 15-minute window, to tune the watermark delay for live bars."""
    return quality.delay_percentiles(read_table(spark, data_dir, "ticks"))


def active_instruments_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active instruments per five-minute window and per day, to detect dropped subscriptions."""
    return quality.active_instruments(read_table(spark, data_dir, "ticks"))
