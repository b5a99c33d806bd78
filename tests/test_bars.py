import pandas as pd
import pytest

from tests.builders import at, bar, table, values
from tickloom.operators import bars as operators
from tickloom.operators.candles import SERIES_KEY, fill_gaps
from tickloom.operators.indicators import shift
from tickloom.operators.pivots import with_pivots
from tickloom.operators.series import with_lookahead_indicators


def test_resample_anchors_bins_at_midnight_of_first_day(spark):
    bars = table(
        spark,
        "minute_bars",
        [bar(ts, 1, 2, 1, 2, 5) for ts in ("2024-03-26 09:15", "09:14", "09:15")],
    )
    assert values(
        operators.resample(bars, {7: 0, 60: 15}), "period_minutes", "ts", "volume"
    ) == [
        (7, at("2024-03-26 09:13"), 5),
        (7, at("09:08"), 5),
        (7, at("09:15"), 5),
        (60, at("2024-03-26 09:15"), 5),
        (60, at("08:15"), 5),
        (60, at("09:15"), 5),
    ]


@pytest.mark.parametrize("minutes, offset", [(7, 0), (60, 15), (45, 10)])
def test_fill_gaps_matches_pandas_for_any_period_and_offset(spark, minutes, offset):
    times = [
        "2024-03-21 11:03",
        "2024-03-21 15:29",
        "2024-03-23 00:05",
        "2024-03-27 09:15",
        "2024-03-27 13:00",
    ]
    rows = [bar(ts, n, n + 2, n - 1, n + 1, 10) for n, ts in enumerate(times, 1)]
    session_dates = [at(f"2024-03-{day}").date() for day in (21, 22, 26, 27, 28)]

    bins = (
        pd.DataFrame(rows)
        .set_index("ts")
        .resample(f"{minutes}min", offset=f"{offset}min")
    )
    expected = bins.agg({"high": "max", "close": "last", "volume": "sum"}).ffill()
    expected = expected[pd.Index(expected.index.date).isin(session_dates)].between_time(
        "09:15", "15:30", inclusive="left"
    )

    candles = table(spark, "minute_bars", rows).selectExpr(
        "'NSE' AS exchange", "'A' AS symbol", "*"
    )
    calendar = spark.createDataFrame(
        [(day,) for day in session_dates], "session_date date"
    )
    filled = fill_gaps(
        operators.resample(candles, {minutes: offset}, SERIES_KEY), minutes, calendar
    )
    assert values(filled, "ts", "high", "close", "volume") == list(
        expected.itertuples(name=None)
    )


def test_price_range_bounds_are_inclusive(spark):
    bars = table(
        spark,
        "minute_bars",
        [bar(f"09:{n}", n, n + 1, n - 1, n) for n in range(14, 20)],
    )
    assert values(operators.price_range_between(bars, at("09:15"), at("09:17"))) == [
        (1, 15, 18, 14, 17, at("09:17"))
    ]


def test_with_pivots_adds_selected_levels_from_separate_daily_history(spark):
    daily_rows = [
        bar("2024-03-20", 1, 12, 6, 9),
        bar("2024-03-26", 1, 99, None, 1),
        bar("2024-03-27", 1, 1, 1, 1),
    ]
    bars = table(spark, "minute_bars", [bar("2024-03-20 10:00"), bar("10:00")])
    levels = with_pivots(
        bars,
        "classic",
        ["pivot_point", "r3"],
        history=table(spark, "minute_bars", daily_rows),
    )
    assert levels.columns == [*bars.columns, "pivot_point", "r3"]
    assert values(levels, "pivot_point", "r3") == [(None, None), (9, 21)]


def test_lookahead_shift_returns_next_value(spark):
    bars = table(spark, "minute_bars", [bar(f"09:{n}", close=n) for n in (15, 16, 17)])
    actual = values(with_lookahead_indicators(bars, shift(1)), "ts", "shifted")
    assert actual == [(at("09:15"), 16), (at("09:16"), 17), (at("09:17"), None)]
