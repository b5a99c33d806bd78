import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from tests.builders import bar, random_bars, table, values
from tests.comparing import assert_same_rows
from tickloom.operators import blocks
from tickloom.operators import indicators as ta
from tickloom.operators.continuation import IncrementalIndicators
from tickloom.operators.series import Series, with_indicators
from tickloom.operators.skew import HOT_KEY_ROWS_SETTING
from tickloom.sources.schemas import SchemaError


def all_incremental_indicators():
    return [
        *(ta.sma(), ta.wma(), ta.hma(), ta.ema(), ta.rma(), ta.smma(), ta.shift(30)),
        *(
            ta.bollinger(),
            ta.donchian(prefix="channel_"),
            ta.alligator(),
            ta.fractal_bands(),
        ),
        *(
            ta.rsi(),
            ta.true_range(),
            ta.atr(),
            ta.supertrend(),
            ta.macd(),
            ta.adx(),
            ta.stochastic(),
        ),
        ta.heikin_ashi(),
    ]


def compute_indicators(spark, bars, *indicators):
    result_df = with_indicators(
        table(spark, "minute_bars", bars[::-1] + bars[:7]), *indicators
    )
    return result_df.toArrow().sort_by("ts").to_pandas()


def assert_columns_close(pdf, expected):
    for name, expected_values in expected.items():
        np.testing.assert_allclose(
            pdf[name], expected_values, atol=1e-7, rtol=0, err_msg=name
        )


def weighted_moving_average(series, period):
    return series.rolling(period).apply(
        lambda window: np.average(window, weights=range(1, period + 1))
    )


def test_moving_averages_match_pandas_with_null_closes(spark):
    bars = random_bars(120)
    for i in (0, 1, 40, 70, 71, 72, 119):
        bars[i]["close"] = None
    pdf = compute_indicators(
        spark,
        bars,
        ta.sma(5),
        ta.ema(9),
        ta.ema(1, name="same"),
        ta.rma(6),
        ta.wma(4),
        ta.hma(9),
        ta.bollinger(7, 1.5),
    )
    close = pdf.close
    assert_columns_close(
        pdf,
        {
            "sma": close.rolling(5).mean(),
            "ema": close.ewm(span=9, adjust=False).mean(),
            "same": close.ffill(),
            "rma": close.ewm(alpha=1 / 6, adjust=False).mean(),
            "wma": weighted_moving_average(close, 4),
            "hma": weighted_moving_average(
                2 * weighted_moving_average(close, 4)
                - weighted_moving_average(close, 9),
                3,
            ),
            "upper_band": close.rolling(7).mean() + 1.5 * close.rolling(7).std(),
        },
    )


def test_oscillators_match_pandas_with_custom_periods(spark):
    indicators = (
        ta.rsi(5),
        ta.atr(5),
        ta.macd(4, 9, 5),
        ta.stochastic(6, 2, 4),
        ta.stoch_rsi(5, 2, 2, prefix="rsi_"),
    )
    pdf = compute_indicators(spark, random_bars(150), *indicators)
    change = pdf.close.diff()
    prev_close = pdf.close.shift()

    def ewm_mean(series, **ewm_kwargs):
        return series.ewm(adjust=False, **ewm_kwargs).mean()

    def stochastic_k(value, high, low, period):
        return (
            100
            * (value - low.rolling(period).min())
            / (high.rolling(period).max() - low.rolling(period).min())
        )

    rsi = (
        100
        * ewm_mean(change.clip(lower=0), alpha=0.2)
        / ewm_mean(change.abs(), alpha=0.2)
    )
    macd = ewm_mean(pdf.close, span=4) - ewm_mean(pdf.close, span=9)
    assert_columns_close(
        pdf,
        {
            "rsi": rsi,
            "atr": ewm_mean(
                np.maximum(pdf.high, prev_close) - np.minimum(pdf.low, prev_close),
                alpha=0.2,
            ),
            "histogram": macd - ewm_mean(macd, span=5),
            "pct_d": stochastic_k(pdf.close, pdf.high, pdf.low, 6)
            .rolling(2)
            .mean()
            .rolling(4)
            .mean(),
            "rsi_pct_k": stochastic_k(rsi, rsi, rsi, 5).rolling(2).mean(),
        },
    )


def test_indicators_handle_constant_prices(spark):
    bars = [
        {**row, **dict.fromkeys(("open", "high", "low", "close"), 0.1)}
        for row in random_bars(40)
    ]
    last = compute_indicators(spark, bars, *all_incremental_indicators()).iloc[-1]
    assert [last.sma, last.ema, last.rma, last.atr, last.macd, last.high_line] == [
        0.1,
        0.1,
        0.1,
        0,
        0,
        0,
    ]
    assert last.upper_band == last.mid_band == last.lower_band
    assert pd.isna([last.rsi, last.adx, last.pct_k]).all()


def test_adx_counts_both_directional_moves_when_equal(spark):
    bars = [bar(f"09:{15 + n}", 10.0, 10.0 + n, 10.0 - n, 10.0) for n in range(4)]
    assert compute_indicators(spark, bars, ta.adx(3, 3)).adx.fillna(-1).tolist() == [
        -1,
        -1,
        0,
        0,
    ]


def test_fractal_bands_ignore_bar_that_is_both_high_and_low_fractal(spark):
    ranges = [(5, 4), (5, 4), (9, 1), (5, 4), (5, 4), (8, 4), (5, 4), (5, 4)]
    bars = [
        bar(f"09:{15 + n}", 4.5, high, low, 4.5) for n, (high, low) in enumerate(ranges)
    ]
    pdf = compute_indicators(spark, bars, ta.fractal_bands(2))
    assert pdf.high_line.tolist() == [0] * 7 + [4] and not pdf.low_line.any()


def test_required_price_columns_are_case_insensitive(spark):
    bars = table(
        spark, "minute_bars", [bar("09:15", 1, 3, 1, 2), bar("09:16", 5, 6, 5, 5)]
    )
    uppercase_df = bars.toDF(*map(str.upper, bars.columns))
    assert values(with_indicators(uppercase_df, ta.atr()), "atr") == [None, 4]
    with pytest.raises(SchemaError, match="low"):
        with_indicators(uppercase_df.drop("low"), ta.atr())


def test_accepts_any_numeric_source_and_rejects_duplicate_output_names(spark):
    bars = table(
        spark, "minute_bars", [bar("09:15", volume=10), bar("09:16", volume=21)]
    )
    assert values(with_indicators(bars, ta.ema(3, "volume")), "ema") == [10, 15.5]
    with pytest.raises(ValueError, match="upper_band"):
        with_indicators(bars, ta.bollinger(), ta.donchian())


@pytest.mark.parametrize("hot_key_rows, per_day", [(12_500, 300), (3_500, 7)])
def test_split_series_matches_single_pass_exactly(
    spark, configure, hot_key_rows, per_day
):
    # The flat range is longer than any warm-up, so its blocks start from the wrong state and must be recomputed.
    hot_key_bars = random_bars(9_500, per_day=per_day, flat=range(3_500, 9_200))
    bars = table(
        spark,
        "minute_bars",
        hot_key_bars
        + [hot_key_bars[5]] * 3_500
        + random_bars(60, token=2)
        + random_bars(1, token=3),
    )
    indicators = [*all_incremental_indicators(), ta.stoch_rsi(prefix="rsi_")]
    expected = with_indicators(bars, *indicators).toArrow()

    configure(HOT_KEY_ROWS_SETTING, hot_key_rows)
    series = Series.of(bars)
    assert series.is_split
    assert_same_rows(series.compute(*indicators).rows.toArrow(), expected, tolerance=0)


def test_consecutive_null_blocks_converge_in_few_passes(spark, configure, monkeypatch):
    rows = random_bars(20_000, per_day=250)
    bars = table(
        spark,
        "minute_bars",
        rows[:100] + [{**row, "close": None} for row in rows[100:-100]] + rows[-100:],
    )
    expected = with_indicators(bars, ta.ema(2)).toArrow()

    calls, original = [], blocks.wrong_starts
    monkeypatch.setattr(
        blocks,
        "wrong_starts",
        lambda boundaries, key: calls.append(boundaries) or original(boundaries, key),
    )
    configure(HOT_KEY_ROWS_SETTING, 7_500)
    assert_same_rows(with_indicators(bars, ta.ema(2)).toArrow(), expected, tolerance=0)
    assert 1 < len(calls) <= 4


@pytest.mark.parametrize("slope", [0.25, -0.05])
def test_path_dependent_series_converges_in_fewer_passes_than_blocks(
    spark, configure, monkeypatch, slope
):
    # A short random walk with much higher highs is followed by a linear trend spanning twenty blocks.
    rows = [
        {**row, "high": row["high"] + 9_000} for row in random_bars(30_000, per_day=250)
    ]
    for i, row in enumerate(rows[103:]):
        price = 3_000 + slope * i
        row |= {
            "open": price,
            "high": price + 1.75,
            "low": price - 1.75,
            "close": price,
        }
    bars = table(spark, "minute_bars", rows)
    indicators = (ta.supertrend(7), ta.heikin_ashi(), ta.ema(5))
    expected = with_indicators(bars, *indicators).toArrow()

    mismatch_counts = []
    original = blocks.wrong_starts
    monkeypatch.setattr(
        blocks,
        "wrong_starts",
        lambda *args: mismatch_counts.append(original(*args).count())
        or original(*args),
    )
    configure(HOT_KEY_ROWS_SETTING, 7_500)
    assert_same_rows(
        with_indicators(bars, *indicators).toArrow(), expected, tolerance=0
    )
    assert mismatch_counts[1] >= 10 and len(mismatch_counts) == 3


def test_groups_can_span_arrow_batches(spark, configure):
    bars = table(
        spark,
        "minute_bars",
        [row for token in range(1, 30) for row in random_bars(token, token)],
    )
    expected = with_indicators(bars, ta.ema(), ta.heikin_ashi()).toArrow()
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert_same_rows(
        with_indicators(bars, ta.ema(), ta.heikin_ashi()).toArrow(),
        expected,
        tolerance=0,
    )


def test_incremental_computation_matches_single_pass(spark):
    first_series = random_bars(130)
    second_series = random_bars(45, token=2)
    indicators = all_incremental_indicators()
    batches = [first_series[:3], first_series[2:90] + second_series, first_series[80:]]
    state_df, outputs = None, []
    for batch in batches:
        result_df, state_df = IncrementalIndicators(indicators).extend(
            table(spark, "minute_bars", batch), state_df
        )
        outputs.append(result_df)
    expected_df = with_indicators(
        table(spark, "minute_bars", first_series + second_series), *indicators, keep=()
    )
    assert_same_rows(
        outputs[0].union(outputs[1]).union(outputs[2]).toArrow(),
        expected_df.toArrow(),
        tolerance=0,
    )
    assert state_df.count() == 2 * max(indicator.lookback for indicator in indicators)


def test_rejects_state_from_different_indicators(spark):
    bars = random_bars(4)
    _, state_df = IncrementalIndicators([ta.rsi()]).extend(
        table(spark, "minute_bars", bars[:2]), None
    )
    with pytest.raises(PythonException, match="made by other indicators"):
        IncrementalIndicators([ta.ema()]).extend(
            table(spark, "minute_bars", bars[2:]), state_df
        )
