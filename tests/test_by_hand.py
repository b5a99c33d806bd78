"""Small cases with hand-computed expected values, independent of any reference implementation. All rows are synthetic."""

import json
from datetime import timedelta

import pytest

from tests.builders import at, bar, table, values
from tickloom.operators import indicators as ta
from tickloom.operators.bars import with_vwap
from tickloom.operators.feed import depth_liquidity
from tickloom.operators.orders import match_fills
from tickloom.operators.pivots import daily_levels
from tickloom.operators.series import with_indicators
from tickloom.strategy.option_orders import ORDER_SCHEMA
from tickloom.strategy.reports import compute_excursions, compute_option_pnl


def minutes(spark, prices):
    rows = [
        bar(at("09:15") + timedelta(minutes=i), *bar_values)
        for i, bar_values in enumerate(prices)
    ]
    return table(spark, "minute_bars", rows)


def compute_indicator(spark, prices, indicator):
    return (
        with_indicators(minutes(spark, prices), indicator)
        .toArrow()
        .sort_by("ts")
        .to_pydict()
    )


def test_smma_is_seeded_with_simple_mean(spark):
    # (1 + 2 + 6) / 3, then (2 * 3 + 9) / 3 and (2 * 5 + 2) / 3.
    assert compute_indicator(
        spark, [(close,) * 4 for close in (1, 2, 6, 9, 2)], ta.smma(3)
    )["smma"] == [None, None, 3, 5, 4]


def test_donchian_channel_ignores_extremes_outside_window(spark):
    actual = compute_indicator(
        spark,
        [(5, high, low, 5) for high, low in ((9, 1), (6, 4), (7, 3), (5, 5))],
        ta.donchian(2),
    )
    assert actual["upper_band"] == [None, 9, 7, 7]
    assert actual["lower_band"] == [None, 1, 3, 3]
    assert actual["mid_band"] == [None, 5, 5, 5]


def test_alligator_lines_have_warmup_and_lag(spark):
    actual = compute_indicator(
        spark, [(0, mid + 1, mid - 1, 0) for mid in range(1, 23)], ta.alligator()
    )
    # The mean of 1 to n is (n + 1) / 2, and the next mid price, n + 1, raises it by (n + 1) / 2n.
    for line, first_bar, expected in (
        ("lips", 8, [3, 3.6]),
        ("teeth", 13, [4.5, 5.0625]),
        ("jaw", 21, [7, 7 + 7 / 13]),
    ):
        assert actual[line][: first_bar + 1] == pytest.approx(
            [None] * (first_bar - 1) + expected
        )


def test_heikin_ashi_open_is_midpoint_of_previous_open_and_close(spark):
    actual = compute_indicator(
        spark,
        [(10, 14, 8, 12), (12, 13, 12, 13), (20, 21, 19, 20.5), (5, 6, 4, 5)],
        ta.heikin_ashi(),
    )
    # The third close (20.125) and the fourth open (15.925) are floored to the tick size.
    assert actual["ha_close"] == [11, 12.5, 20.1, 5]
    assert actual["ha_open"] == [11, 11, 11.75, 15.9]
    assert actual["ha_high"] == [14, 13, 21, 15.9]
    assert actual["ha_low"] == [8, 11, 11.75, 4]


def test_supertrend_trails_price_and_reverses(spark):
    prices = [
        (10, 11, 9, 10),
        (10, 11, 9, 10),
        (10, 11, 9, 10),
        (14, 16, 14, 16),
        (16, 17, 15, 16),
        (10, 11, 9, 9),
    ]
    actual = compute_indicator(spark, prices, ta.supertrend(2, 1))
    # The average true range is 2, 2, 4, 3 and 5. The line starts at 10 + 2, flips to 15 - 4, rises to 16 - 3, and
    # flips back to 10 + 5 when the close falls below it.
    assert actual["line"] == [0, 0, 12, 11, 13, 15]
    assert actual["direction"] == [None, None, "down", "up", "up", "down"]


def test_vwap_weights_closes_and_is_null_without_volume(spark):
    bars = minutes(
        spark,
        [
            (1, 1, 1, close, volume)
            for close, volume in ((9, 0), (10, 1), (20, 3), (7, None), (5, 6))
        ],
    )
    assert [vwap for _, vwap in values(with_vwap(bars), "ts", "vwap")] == [
        None,
        10,
        17.5,
        None,
        10,
    ]


# Levels for a day that opens at 100, given a previous day with high 120, low 90 and close 96.
EXPECTED_PIVOTS = {
    "standard": dict(
        pivot_point=102,
        tc=105,
        bc=99,
        r1=114,
        s1=84,
        r2=132,
        s2=72,
        r3=144,
        s3=54,
        r5=168,
        s5=18,
    ),
    "classic": dict(
        pivot_point=102, r1=114, s1=84, r2=132, s2=72, r3=162, s3=42, r4=192, s4=12
    ),
    "demark": dict(pivot_point=106.5, r1=123, s1=93),
    "woodie": dict(
        pivot_point=102.5,
        r1=115,
        s1=85,
        r2=132.5,
        s2=72.5,
        r3=145,
        s3=55,
        r4=175,
        s4=85,
    ),
    "fibonacci": dict(
        pivot_point=102, r1=113.46, s1=90.54, r2=120.54, s2=83.46, r3=132, s3=72
    ),
    "camarilla": dict(
        pivot_point=102,
        r1=98.75,
        s1=93.25,
        r2=101.5,
        s2=90.5,
        r3=104.25,
        s3=87.75,
        r4=112.5,
        s4=79.5,
    ),
}


@pytest.mark.parametrize("family", EXPECTED_PIVOTS)
def test_pivot_levels(spark, family):
    bars = table(
        spark,
        "minute_bars",
        [bar("2024-03-26 10:00", 110, 120, 90, 96), bar("09:15", 100, 101, 99, 100)],
    )
    (levels,) = daily_levels(bars, family).collect()
    assert {level: levels[level] for level in EXPECTED_PIVOTS[family]} == pytest.approx(
        EXPECTED_PIVOTS[family]
    )


def test_fills_are_matched_in_fifo_order(spark):
    fills = [
        ("s1", "S", "3", "12", 0),
        ("b2", "B", "4", "11", 1),
        ("b1", "B", "2", "10", 1),
        ("s2", "S", "1", "9", 2),
    ]
    polls = [
        dict(nstordno=order_id, trantype=side, fillshares=qty, avgprc=price, row_id=1)
        | dict(
            user_id="A",
            exchange="NFO",
            trsym="X",
            pcode="MIS",
            orderentrytime=f"27/03/2024 10:00:0{second}",
        )
        for order_id, side, qty, price, second in [
            *fills,
            ("unreadable", "S", "1.0", "9", 3),
        ]
    ]
    matched = values(
        match_fills(table(spark, "order_book", polls)),
        "buy_order",
        "sell_order",
        "qty",
        "pnl",
    )
    assert matched == [
        ("b1", "s1", 2, 4),
        ("b2", None, 2, None),
        ("b2", "s1", 1, 1),
        ("b2", "s2", 1, -2),
    ]


def test_depth_liquidity_is_time_weighted(spark):
    updates = [
        dict(bp1="10", bq1="5"),
        dict(sp1="11"),
        dict(sp1="13", bq1="?", sq5="8"),
        dict(bp1="14"),
        {},
    ]
    messages = [
        dict(
            msg_seq=second,
            received_at=at(f"10:00:0{second}"),
            payload=json.dumps(dict(update, t="df", e="E", tk="1")),
        )
        for second, update in zip((0, 1, 4, 5, 9), updates)
    ]
    # The spread is 1 for three seconds and 3 for one second. The crossed book that follows is excluded.
    assert values(depth_liquidity(table(spark, "feed_messages", messages)))[0][3:] == (
        5,
        4,
        1.5,
        5,
        2,
    )


def test_bar_shared_by_consecutive_trades_is_assigned_to_earlier_trade(spark):
    series = minutes(
        spark, [(9, 99, 1, 10), (10, 14, 9, 12), (12, 14, 7, 8)]
    ).selectExpr("'X' AS symbol", "*")
    stopped_trade = ("X", at("09:15"), "BUY", 10.0, at("09:17"), "SL HIT")
    trades = spark.createDataFrame(
        [stopped_trade, ("X", at("09:17"), "SELL", 8.0, at("15:25"), "Day Exit")],
        "symbol string, entry_ts timestamp_ntz, side string, entry_price double, exit_ts timestamp_ntz, reason string",
    )
    columns = (
        "side",
        "n_bars",
        "open",
        "close",
        "high_ts",
        "best_points",
        "worst_points",
    )
    actual = values(compute_excursions(trades, series), *columns)
    assert actual == [
        ("BUY", 2, 10, 8, at("09:16"), 4, -3),
        ("SELL", 0, None, None, None, None, None),
    ]


def test_option_orders_are_priced_at_bar_close_using_same_day_quotes(spark):
    next_day_trade = "2024-03-28 09:15", "2024-03-28 10:00", "UBB"
    trades = [
        ("09:20", "09:30", "SL HIT"),
        ("15:00", "15:25", "Day Exit"),
        next_day_trade,
    ]
    orders = [
        dict(
            symbol="A",
            entry_ts=at(entry_ts),
            action=action,
            ts=at(order_ts),
            reason=reason,
            token=7,
            qty=50,
        )
        for entry_ts, exit_ts, exit_reason in trades
        for action, order_ts, reason in (
            ("BUY", entry_ts, "Entry"),
            ("SELL", exit_ts, exit_reason),
        )
    ]
    prices = {
        "09:21": 10.0,
        "09:21:01": 99.0,
        "09:30:59": 8.0,
        "15:25": 13.0,
        "15:25:30": 99.0,
        next_day_trade[1]: 5.0,
    }
    quotes = [
        ("NFO", "7", seq, at(received_at), price)
        for seq, (received_at, price) in enumerate(prices.items())
    ]
    quote_schema = "exchange string, token string, msg_seq int, received_at timestamp_ntz, ltp double"
    pnl_df = compute_option_pnl(
        spark.createDataFrame(orders, ORDER_SCHEMA),
        spark.createDataFrame(quotes, quote_schema),
    )
    actual = values(
        pnl_df, "entry_ts", "buy_premium", "sell_premium", "pnl", "total_pnl"
    )
    assert [row[1:] for row in actual] == [
        (10, 8, -100, -100),
        (8, 13, 250, 150),
        (None, 5, None, 150),
    ]
