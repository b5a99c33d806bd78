"""Technical indicators, to be passed to ``series.with_indicators``.

Periods count bars, not minutes: overnight breaks and gaps are not filled and do not reset an indicator. A
rolling value is null until its window is full and wherever the window contains a null. The moving averages
and bands accept bars with missing prices; the other indicators require ``bars.complete(...)``.

``name`` or ``prefix`` sets the output column names, so that one indicator can be used with several periods.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce
from math import inf, nan, sqrt
from operator import add

import numpy as np
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    lag,
    least,
    row_number,
    stddev,
    try_divide,
    when,
)

from tickloom.functions.columns import ColumnOrName, column
from tickloom.functions.prices import PRICE_TOLERANCE, floor_to_tick
from tickloom.operators import recurrences as steps
from tickloom.operators.recurrences import DAY_NUMBER, Recurrence
from tickloom.operators.scan import LONGEST_STRETCH, AffineScan, ScanState
from tickloom.operators.series import Indicator

# Alligator lines: the period of each smoothed average and the number of bars it is shifted by.
ALLIGATOR_LINES = {"jaw": (13, 8), "teeth": (8, 5), "lips": (5, 3)}

# After this many periods, a smoothed average is normally bit-for-bit independent of its initial state.
_WARM_UP_PERIODS = 150

# Upper and lower bounds for any price.
_PRICE_SENTINELS = (1e9, -1e9)

_HLC = ("high", "low", "close")


def _validate_period(period: int) -> int:
    if period < 1:
        raise ValueError(f"a period must be at least 1, not {period}")
    return period


def _rolling(
    aggregate: Callable[..., Column],
    source: ColumnOrName,
    period: int,
    series: WindowSpec,
) -> Column:
    frame = series.rowsBetween(1 - _validate_period(period), 0)
    return when(F.count(source).over(frame) == period, aggregate(source).over(frame))


def _weighted_moving_average(source: str, period: int, series: WindowSpec) -> Column:
    terms = [
        lag(source, offset).over(series) * float(period - offset)
        for offset in range(_validate_period(period))
    ]
    return reduce(add, terms) / (period * (period + 1) / 2)


def _true_range(series: WindowSpec) -> Column:
    """Return the bar's range extended to include the previous close, or its own range on a series' first bar."""
    high = col("high")
    low = col("low")
    prev_close = lag("close").over(series)
    return greatest(
        F.abs(high - low), F.abs(high - prev_close), F.abs(low - prev_close)
    )


def _middle() -> Column:
    return expr("(high + low) / 2")


def _extreme_level_states() -> tuple:
    """Return the upper and lower bounds of a state that consists of a single price level."""
    return tuple((level,) for level in _PRICE_SENTINELS)


def _scan_recurrence(
    output: str,
    source: str,
    period: int,
    step: Callable,
    initial_counters: tuple,
    steady_counters: tuple,
) -> Recurrence:
    """Build a recurrence whose state is a ``ScanState`` plus counters, given their initial and steady-state values."""
    extreme_states = tuple(
        (*ScanState(value=level), *steady_counters) for level in _PRICE_SENTINELS
    )
    # The state stores the lead value from the start of its scan segment, so the warm-up must finish before that.
    warm_up_rows = _WARM_UP_PERIODS * period + LONGEST_STRETCH
    return Recurrence(
        output,
        (source, DAY_NUMBER),
        step,
        (*ScanState(), *initial_counters),
        warm_up_rows,
        extreme_states,
    )


def _exponential_recurrence(
    output: str, source: str, period: int, alpha: float
) -> Recurrence:
    return _scan_recurrence(
        output,
        source,
        period,
        partial(steps.exponential_step, scan=AffineScan(alpha)),
        (1.0,),
        (0.0,),
    )


def _ema_recurrence(output: str, source: str, period: int) -> Recurrence:
    return _exponential_recurrence(
        output, source, period, 2 / (_validate_period(period) + 1)
    )


def _smoothed_recurrence(output: str, source: str, period: int) -> Recurrence:
    step = partial(
        steps.smoothed_step,
        scan=AffineScan(1 / _validate_period(period)),
        seed_rows=period,
    )
    return _scan_recurrence(output, source, period, step, (0.0, 0.0), (period, 0.0))


def _wilder_recurrence(output: str, source: str, period: int) -> Recurrence:
    step = partial(steps.wilder_step, period=_validate_period(period))
    return Recurrence(
        output,
        (source,),
        step,
        (nan,),
        _WARM_UP_PERIODS * period,
        _extreme_level_states(),
    )


def _formula_recurrence(
    output: str, inputs: tuple[str, ...], formula: Callable[..., np.ndarray]
) -> Recurrence:
    return Recurrence(output, inputs, partial(steps.formula_step, formula=formula))


def _window_indicator(
    name: str, source: str, lookback: int, build_expr: Callable[[WindowSpec], Column]
) -> Indicator:
    return Indicator(
        (source,), {name: name}, (lambda series: {name: build_expr(series)},), lookback
    )


def _recurrence_indicator(name: str, recurrence: Recurrence) -> Indicator:
    return Indicator(
        recurrence.inputs[:1], {name: recurrence.output}, recurrences=(recurrence,)
    )


def sma(period: int = 14, source: str = "close", name: str = "sma") -> Indicator:
    """Simple moving average. A constant window returns exactly that value, with no floating-point summation error."""
    mean_col, min_col, max_col = (
        f"_{name}_{suffix}" for suffix in ("mean", "lowest", "highest")
    )

    def compute_stats(series: WindowSpec) -> dict[str, Column]:
        frame = series.rowsBetween(1 - period, 0)
        extremes = {
            min_col: F.min(source).over(frame),
            max_col: F.max(source).over(frame),
        }
        return {mean_col: _rolling(F.sum, source, period, series) / period, **extremes}

    sma_expr = expr(
        f"IF({mean_col} IS NOT NULL AND {min_col} = {max_col}, {min_col}, {mean_col})"
    )
    return Indicator(
        (source,), {name: sma_expr}, (compute_stats,), _validate_period(period) - 1
    )


def rolling_max(
    period: int, source: str = "high", name: str = "rolling_max"
) -> Indicator:
    return _window_indicator(
        name, source, period - 1, partial(_rolling, F.max, source, period)
    )


def rolling_min(
    period: int, source: str = "low", name: str = "rolling_min"
) -> Indicator:
    return _window_indicator(
        name, source, period - 1, partial(_rolling, F.min, source, period)
    )


def shift(bars_back: int, source: str = "close", name: str = "shifted") -> Indicator:
    """Lag ``source`` by ``bars_back`` bars."""
    return _window_indicator(
        name, source, _validate_period(bars_back), lag(source, bars_back).over
    )


def wma(period: int = 14, source: str = "close", name: str = "wma") -> Indicator:
    """Weighted moving average, with weights from 1 for the oldest bar to ``period`` for the latest."""
    return _window_indicator(
        name, source, period - 1, partial(_weighted_moving_average, source, period)
    )


def hma(period: int = 14, source: str = "close", name: str = "hma") -> Indicator:
    """Hull moving average: a weighted moving average with most of its lag removed."""
    raw_hma_col = f"_{name}_ahead"
    smoothing_period = round(sqrt(period))

    def extrapolate(series: WindowSpec) -> dict[str, Column]:
        return {
            raw_hma_col: 2 * _weighted_moving_average(source, period // 2, series)
            - _weighted_moving_average(source, period, series)
        }

    def smooth(series: WindowSpec) -> dict[str, Column]:
        return {name: _weighted_moving_average(raw_hma_col, smoothing_period, series)}

    return Indicator(
        (source,), {name: name}, (extrapolate, smooth), period + smoothing_period - 2
    )


def ema(period: int = 14, source: str = "close", name: str = "ema") -> Indicator:
    """Exponential moving average with alpha 2 / (period + 1), seeded with the first value and forward-filled over nulls."""
    return _recurrence_indicator(name, _ema_recurrence(f"_{name}", source, period))


def rma(period: int = 14, source: str = "close", name: str = "rma") -> Indicator:
    """Like ``ema``, but with Wilder's alpha of 1 / period."""
    return _recurrence_indicator(
        name,
        _exponential_recurrence(
            f"_{name}", source, period, 1 / _validate_period(period)
        ),
    )


def smma(period: int = 14, source: str = "close", name: str = "smma") -> Indicator:
    """Wilder's smoothed moving average, seeded with the simple average at bar ``period``."""
    return _recurrence_indicator(name, _smoothed_recurrence(f"_{name}", source, period))


def rolling_mean_and_stddev(
    source: str, period: int, series: WindowSpec
) -> tuple[Column, Column]:
    """Return the rolling mean and sample standard deviation. The mean is null where Bollinger Bands are undefined."""
    return _rolling(F.sum, source, period, series) / period, stddev(source).over(
        series.rowsBetween(1 - period, 0)
    )


def bollinger(
    period: int = 20, multiplier: float = 2, source: str = "close", prefix: str = ""
) -> Indicator:
    """Bollinger Bands (``upper_band``, ``mid_band``, ``lower_band``): mean +/- ``multiplier`` sample standard deviations."""
    stat_cols = f"_{prefix}band_mean", f"_{prefix}band_deviation"

    def compute_stats(series: WindowSpec) -> dict[str, Column]:
        return dict(zip(stat_cols, rolling_mean_and_stddev(source, period, series)))

    mean = col(stat_cols[0])
    half_width = multiplier * col(stat_cols[1])
    outputs = {
        f"{prefix}upper_band": mean + half_width,
        f"{prefix}mid_band": mean,
        f"{prefix}lower_band": mean - half_width,
    }
    return Indicator((source,), outputs, (compute_stats,), _validate_period(period) - 1)


def donchian(period: int = 20, prefix: str = "") -> Indicator:
    """Donchian channel (``upper_band``, ``mid_band``, ``lower_band``): the highest high, the midpoint and the lowest low."""
    upper_col, mid_col, lower_col = (
        f"{prefix}{band}_band" for band in ("upper", "mid", "lower")
    )

    def compute_extremes(series: WindowSpec) -> dict[str, Column]:
        return {
            upper_col: _rolling(F.max, "high", period, series),
            lower_col: _rolling(F.min, "low", period, series),
        }

    outputs = {
        upper_col: upper_col,
        mid_col: (col(upper_col) + col(lower_col)) / 2,
        lower_col: lower_col,
    }
    return Indicator(("high", "low"), outputs, (compute_extremes,), period - 1)


def alligator(prefix: str = "") -> Indicator:
    """Williams Alligator (``jaw``, ``teeth``, ``lips``): smoothed averages of the mid price, each shifted forward."""

    def lag_mid_prices(series: WindowSpec) -> dict[str, Column]:
        return {
            f"_{line}_source": lag(_middle(), offset).over(series)
            for line, (_, offset) in ALLIGATOR_LINES.items()
        }

    return Indicator(
        reads=("high", "low"),
        windows=(lag_mid_prices,),
        lookback=max(offset for _, offset in ALLIGATOR_LINES.values()),
        recurrences=tuple(
            _smoothed_recurrence(f"_{line}", f"_{line}_source", period)
            for line, (period, _) in ALLIGATOR_LINES.items()
        ),
        outputs={prefix + line: f"_{line}" for line in ALLIGATOR_LINES},
    )


def fractal_bands(count: int = 5, prefix: str = "") -> Indicator:
    """Fractal bands (``low_line``, ``high_line``): the sum of the last ``count`` fractal lows or highs divided by ``count``.

    A fractal is the middle of five bars when its high is strictly above, or its low strictly below, the other four.
    A bar that is both a high and a low fractal counts as neither. Until ``count`` exist, missing fractals count as 0.
    """

    def detect_fractals(series: WindowSpec) -> dict[str, Column]:
        lows, highs = (
            [lag(side, offset).over(series) for offset in range(5)]
            for side in ("low", "high")
        )
        low, high = lows.pop(2), highs.pop(2)
        is_trough = low < least(*lows)
        is_peak = high > greatest(*highs)
        is_confirmed = highs[-1].isNotNull() & (is_trough != is_peak)
        return {
            "_fractal_low": when(is_confirmed & is_trough, low),
            "_fractal_high": when(is_confirmed & is_peak, high),
        }

    sum_cols = {side: f"_{prefix}fractal_{side}_sum" for side in ("low", "high")}
    return Indicator(
        reads=("high", "low"),
        windows=(detect_fractals,),
        lookback=4,
        recurrences=tuple(
            Recurrence(
                sum_col,
                (f"_fractal_{side}",),
                steps.recent_sum_step,
                (0.0,) * _validate_period(count),
                200 * count,
            )
            for side, sum_col in sum_cols.items()
        ),
        outputs={
            f"{prefix}{side}_line": col(sum_col) / count
            for side, sum_col in sum_cols.items()
        },
    )


def rsi(period: int = 14, source: str = "close", name: str = "rsi") -> Indicator:
    """Relative strength index with Wilder smoothing; null until the first price change."""
    gain_col = f"_{name}_gain"
    loss_col = f"_{name}_loss"

    def compute_gain_and_loss(series: WindowSpec) -> dict[str, Column]:
        change = col(source) - lag(source).over(series)
        return {
            gain_col: (F.abs(change) + change) / 2,
            loss_col: (F.abs(change) - change) / 2,
        }

    avg_gain = col(f"{gain_col}_average")
    avg_loss = col(f"{loss_col}_average")
    return Indicator(
        reads=(source,),
        windows=(compute_gain_and_loss,),
        lookback=1,
        recurrences=tuple(
            _wilder_recurrence(f"{col_name}_average", col_name, period)
            for col_name in (gain_col, loss_col)
        ),
        outputs={name: 100 * try_divide(avg_gain, avg_gain + avg_loss)},
    )


def true_range(name: str = "true_range") -> Indicator:
    """True range: the bar's range extended to include the previous close; null on a series' first bar."""

    def compute_true_range(series: WindowSpec) -> dict[str, Column]:
        return {"_true_range": when(row_number().over(series) > 1, _true_range(series))}

    return Indicator(_HLC, {name: "_true_range"}, (compute_true_range,), lookback=1)


def atr(period: int = 14, name: str = "atr") -> Indicator:
    """Average true range with Wilder smoothing, starting at a series' second bar."""
    atr_recurrence = _wilder_recurrence(f"_true_range_{period}", "_true_range", period)
    return replace(
        true_range(),
        recurrences=(atr_recurrence,),
        outputs={name: atr_recurrence.output},
    )


def supertrend(period: int = 14, multiplier: float = 3, prefix: str = "") -> Indicator:
    """Supertrend ``line`` and ``direction`` ('up' or 'down'); 0 and null respectively for the first ``period`` bars."""
    atr_indicator = atr(period)
    (atr_recurrence,) = atr_indicator.recurrences
    step = partial(steps.ratchet_step, period=period, multiplier=multiplier)
    reset_states = tuple((period, inf, -inf, line, 0.0) for line in (inf, -inf))
    inputs = "_middle", atr_recurrence.output, "close"
    line_recurrence = Recurrence(
        f"_{prefix}line",
        inputs,
        step,
        (0.0,) * 5,
        atr_recurrence.memory,
        resets=reset_states,
    )
    line = col(line_recurrence.output)
    direction = when(line > 0, when(col("close") < line, "down").otherwise("up"))
    return replace(
        atr_indicator,
        windows=(*atr_indicator.windows, lambda _: {"_middle": _middle()}),
        recurrences=(atr_recurrence, line_recurrence),
        outputs={f"{prefix}line": line, f"{prefix}direction": direction},
    )


def macd(
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    source: str = "close",
    prefix: str = "",
) -> Indicator:
    """MACD: ``macd`` (fast EMA minus slow EMA), ``signal_line`` (its EMA) and ``histogram`` (their difference)."""
    fast_col, slow_col, macd_col, signal_col = (
        f"_{prefix}macd_{suffix}" for suffix in ("fast", "slow", "gap", "signal")
    )
    return Indicator(
        reads=(source,),
        recurrences=(
            _ema_recurrence(fast_col, source, fast),
            _ema_recurrence(slow_col, source, slow),
            _formula_recurrence(macd_col, (fast_col, slow_col), lambda a, b: a - b),
            _ema_recurrence(signal_col, macd_col, signal),
        ),
        outputs={
            f"{prefix}macd": macd_col,
            f"{prefix}signal_line": signal_col,
            f"{prefix}histogram": col(macd_col) - col(signal_col),
        },
    )


def adx(period: int = 14, smoothing: int = 14, name: str = "adx") -> Indicator:
    """Smoothed average directional index, starting at bar ``period``.

    The average true range cancels out of the formula and only determines where the index is defined:
    after ``period`` bars with zero true range, the last value is carried forward.
    """
    plus_dm_col, minus_dm_col, mask_col, dx_col = (
        f"_{name}_{suffix}" for suffix in ("up", "down", "defined", "index")
    )

    def compute_directional_movement(series: WindowSpec) -> dict[str, Column]:
        up_move = col("high") - lag("high").over(series)
        down_move = lag("low").over(series) - col("low")
        return {
            plus_dm_col: when((up_move < 0) | (up_move < down_move), 0.0).otherwise(
                up_move
            ),
            minus_dm_col: when((down_move < 0) | (down_move < up_move), 0.0).otherwise(
                down_move
            ),
            "_bar_range": _true_range(series),
        }

    def compute_valid_mask(series: WindowSpec) -> dict[str, Column]:
        return {mask_col: when(_rolling(F.max, "_bar_range", period, series) > 0, 1.0)}

    def compute_dx(
        plus_dm: np.ndarray, minus_dm: np.ndarray, valid_mask: np.ndarray
    ) -> np.ndarray:
        return 100 * abs(plus_dm - minus_dm) / (plus_dm + minus_dm) * valid_mask

    return Indicator(
        reads=_HLC,
        windows=(compute_directional_movement, compute_valid_mask),
        lookback=period,
        recurrences=(
            *(
                _wilder_recurrence(f"{dm_col}_average", dm_col, period)
                for dm_col in (plus_dm_col, minus_dm_col)
            ),
            _formula_recurrence(
                dx_col,
                (f"{plus_dm_col}_average", f"{minus_dm_col}_average", mask_col),
                compute_dx,
            ),
            _exponential_recurrence(
                f"_{name}", dx_col, period + smoothing, 1 / _validate_period(smoothing)
            ),
        ),
        outputs={name: f"_{name}"},
    )


def _stochastic_oscillator(
    sources: tuple[str, str, str],
    period: int,
    k_period: int,
    d_period: int,
    min_range: float,
    prefix: str,
) -> Indicator:
    high_col, low_col, value_col = sources
    raw_k_col = f"_{prefix}raw_k"
    pct_k_col = f"{prefix}pct_k"
    pct_d_col = f"{prefix}pct_d"

    def compute_raw_k(series: WindowSpec) -> dict[str, Column]:
        lowest = _rolling(F.min, low_col, period, series)
        value_range = _rolling(F.max, high_col, period, series) - lowest
        return {
            raw_k_col: when(
                F.abs(value_range) >= min_range,
                try_divide(100 * (column(value_col) - lowest), value_range),
            )
        }

    return Indicator(
        reads=sources,
        windows=(
            compute_raw_k,
            lambda series: {pct_k_col: _rolling(avg, raw_k_col, k_period, series)},
            lambda series: {pct_d_col: _rolling(avg, pct_k_col, d_period, series)},
        ),
        lookback=period + k_period + d_period - 3,
        outputs={pct_k_col: pct_k_col, pct_d_col: pct_d_col},
    )


def stochastic(
    period: int = 14, k_period: int = 3, d_period: int = 3, prefix: str = ""
) -> Indicator:
    """Stochastic oscillator: the close's position in the period's range, smoothed once (``pct_k``) and twice (``pct_d``)."""
    return _stochastic_oscillator(_HLC, period, k_period, d_period, 0.0, prefix)


def stoch_rsi(
    period: int = 14, k_period: int = 3, d_period: int = 3, prefix: str = ""
) -> Indicator:
    """Stochastic oscillator of the RSI; null where the RSI's range is only floating-point noise (below ``PRICE_TOLERANCE``)."""
    rsi_col = f"_{prefix}strength"
    oscillator = _stochastic_oscillator(
        (rsi_col,) * 3, period, k_period, d_period, PRICE_TOLERANCE, prefix
    )
    return replace(oscillator, needs=(rsi(period, name=rsi_col),))


def heikin_ashi() -> Indicator:
    """Heikin-Ashi candles (``ha_open``, ``ha_high``, ``ha_low``, ``ha_close``), with averages floored to the tick size."""

    def compute_open_and_close(_: WindowSpec) -> dict[str, Column]:
        return {
            "_ha_first_open": floor_to_tick(expr("(open + close) / 2")),
            "_ha_close": floor_to_tick(expr("(open + high + low + close) / 4")),
        }

    inputs = "_ha_first_open", "_ha_close"
    return Indicator(
        reads=("open", *_HLC),
        windows=(compute_open_and_close,),
        recurrences=(
            Recurrence(
                "_ha_open",
                inputs,
                steps.candle_open_step,
                (nan,),
                1_000,
                _extreme_level_states(),
            ),
        ),
        outputs={
            "ha_open": "_ha_open",
            "ha_high": expr("greatest(_ha_open, _ha_close, high)"),
            "ha_low": expr("least(_ha_open, _ha_close, low)"),
            "ha_close": "_ha_close",
        },
    )
