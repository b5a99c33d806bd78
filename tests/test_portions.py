"""Test that task count, not task size, grows with the input, regardless of the session's shuffle partition count."""

import re

import pytest

from tests.builders import bar, random_bars, table, values
from tests.comparing import assert_same_rows
from tests.test_skew import get_executed_plan
from tickloom.operators import screens
from tickloom.operators.bars import resample
from tickloom.operators.skew import TASK_ROWS_SETTING


@pytest.fixture
def keys_dealt_in_portions(spark, configure):
    """Return a function that asserts small partitions preserve an operator's output and returns its partition keys."""

    def get_partition_keys(operator):
        num_partitions = spark.sparkContext.defaultParallelism + 3
        unique_bars = [
            row
            for token in range(1, 10)
            for row in random_bars(20 * num_partitions, token)
        ]
        bars = table(spark, "minute_bars", unique_bars + unique_bars[::9])
        expected = operator(bars).toArrow()
        configure(TASK_ROWS_SETTING, 200)
        result_df = operator(bars)
        assert expected.num_rows
        assert_same_rows(result_df.toArrow(), expected, tolerance=0)
        keys = re.findall(
            rf"Exchange hashpartitioning\((.*), {num_partitions}\)",
            get_executed_plan(result_df),
        )
        return {re.sub(r"#\d+L?", "", key) for key in keys}

    return get_partition_keys


def test_resample_partitions_by_day_and_bin(keys_dealt_in_portions):
    keys = keys_dealt_in_portions(lambda bars: resample(bars, {5: 0, 7: 0}))
    assert keys == {
        "instrument_token, session_date",
        "instrument_token, period_minutes, start",
    }


def test_bin_spanning_midnight_aggregates_both_days(spark):
    before_midnight = [
        bar("2024-03-26 23:58", high=9.0, volume=1),
        bar("2024-03-26 23:59", open=5.0, close=6.0),
    ]
    after_midnight = [
        bar("00:00", open=4.0, close=3.0, volume=2),
        bar("00:01", low=1.0),
    ]
    bins = resample(
        table(spark, "minute_bars", before_midnight + after_midnight), {60: 15}
    )
    assert values(bins, "open", "high", "low", "close", "volume") == [(5, 9, 1, 3, 3)]


def test_uptrend_screen_partitions_by_instrument_and_day(keys_dealt_in_portions):
    assert keys_dealt_in_portions(screens.strongest_uptrends) == {
        "instrument_token",
        "instrument_token, session_date",
    }


def test_higher_timeframe_trends_partition_by_day_and_bucket(keys_dealt_in_portions):
    keys = keys_dealt_in_portions(
        lambda bars: screens.higher_timeframe_trends(bars, {5: 0, 60: 15})
    )
    assert keys == {"instrument_token, session_date", "instrument_token, _bucket"}
