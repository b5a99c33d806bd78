"""Entry signals as window expressions over Heikin-Ashi candles.

Multiple settings can be evaluated in one pass. They share the candles, the sort and each period's mean and
standard deviation, and differ only in which candles broke a band, which is stored as one bit per setting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import coalesce, expr, lag

from tickloom.functions.prices import PRICE_TOLERANCE
from tickloom.operators.indicators import heikin_ashi, rolling_mean_and_stddev
from tickloom.operators.series import Indicator, Series
from tickloom.strategy.settings import MAX_CONFIRMATION_BARS, Settings

MAX_SETTINGS = 63
LOOKBACKS = range(1, MAX_CONFIRMATION_BARS + 1)


def _band_break_bitmask_sql(settings: Sequence[Settings], price: str, sign: str) -> str:
    """Build SQL for a bitmask of the settings whose band the price is above (sign +) or below (sign -)."""
    return " + ".join(
        f"""IF({sign}({price} - _mean_{setting.band_period}) - {setting.band_multiplier}D * _deviation_{setting.band_period}
               > {PRICE_TOLERANCE}, {1 << index}L, 0L)"""
        for index, setting in enumerate(settings)
    )


def _detect_reversal(lookback: int) -> Column:
    """Detect a close reversing past the candle ``lookback`` bars ago, if that broke a band in its body's direction."""
    candle = f"_back_{lookback}"
    return expr(f"""
        CASE WHEN {candle}.breaks_low > 0 AND {candle}.open > {candle}.close AND ha_close > {candle}.high
             THEN struct(1 AS side, least({candle}.low, _back_1.low) AS stop,
                         {lookback} AS lookback, {candle}.ts, {candle}.breaks_low AS settings)
             WHEN {candle}.breaks_high > 0 AND {candle}.open < {candle}.close AND ha_close < {candle}.low
             THEN struct(-1 AS side, greatest({candle}.high, _back_1.high) AS stop,
                         {lookback} AS lookback, {candle}.ts, {candle}.breaks_high AS settings)
        END""")


def band_reversals(settings: Sequence[Settings]) -> Indicator:
    """Build a Heikin-Ashi reversal indicator with the ``previous`` candle, ``turn_<n>`` per lookback and ``signal``.

    Each ``turn_<n>`` is null or a struct of ``side`` (1 to buy, -1 to sell), ``stop``, and the breakout candle's
    ``lookback``, ``ts`` and ``settings`` bitmask. ``signal`` is the reversal with the shortest lookback.
    """
    if not 0 < len(settings) <= MAX_SETTINGS:
        raise ValueError(f"one pass takes from 1 to {MAX_SETTINGS} settings")
    periods = sorted({setting.band_period for setting in settings})

    def compute_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        return {
            f"_{stat}_{period}": value
            for period in periods
            for stat, value in zip(
                ("mean", "deviation"),
                rolling_mean_and_stddev("ha_close", period, window),
            )
        }

    def build_lagged_candles(window: WindowSpec) -> dict[str, Column]:
        candle = expr(
            f"""struct(
            ts, ha_open AS open, ha_high AS high, ha_low AS low, ha_close AS close,
            {_band_break_bitmask_sql(settings, "ha_low", "-")} AS breaks_low, {_band_break_bitmask_sql(settings, "ha_high", "+")} AS breaks_high)"""
        )
        return {
            f"_back_{lookback}": lag(candle, lookback).over(window)
            for lookback in LOOKBACKS
        }

    reversals = {
        f"turn_{lookback}": _detect_reversal(lookback) for lookback in LOOKBACKS
    }
    return Indicator(
        reads=("ha_open", "ha_high", "ha_low", "ha_close"),
        windows=(compute_rolling_stats, build_lagged_candles),
        lookback=periods[-1] - 1 + MAX_CONFIRMATION_BARS,
        outputs={
            "previous": "_back_1",
            **reversals,
            "signal": coalesce(*reversals.values()),
        },
    )


def build_signal_series(
    series: DataFrame, settings: Sequence[Settings], *extra_indicators: Indicator
) -> Series:
    """Add Heikin-Ashi candles, their ``band_reversals`` and any extra indicators to a ``minute_series``."""
    candles = Series.of(series, "symbol", has_repeats=False).compute(
        heikin_ashi(), keep=("high", "low", "close")
    )
    return candles.compute(band_reversals(settings), *extra_indicators)


def side_name_sql(side: str) -> str:
    """Build SQL that maps a side of 1 or -1 to 'BUY' or 'SELL'."""
    return f"IF({side} > 0, 'BUY', 'SELL')"


def find_entry_signals(series: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return every candle that confirms a reversal, regardless of the time of day or the current position."""
    signals = build_signal_series(series, [settings]).rows.filter("signal IS NOT NULL")
    side = f"{side_name_sql('signal.side')} AS side"
    return signals.selectExpr(
        "symbol", "ts", side, "signal.lookback", "signal.ts AS break_ts", "signal.stop"
    )
