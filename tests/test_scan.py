"""Test that the affine scan matches the sequential recurrences and is bit-identical however a series is split."""

from itertools import pairwise
from math import isnan, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.operators import indicators as ta

AVERAGES = (ta.ema, ta.rma, ta.smma)
PERIODS = (1, 2, 14, 200)
BARS_PER_DAY = (1, 7, 375, 1_440)


def prices(count, seed=0):
    """Generate a random walk with isolated missing values and one long gap."""
    rng = np.random.default_rng(seed)
    values = np.round(1_000 + rng.normal(size=count).cumsum(), 2)
    values[rng.random(count) < 0.002] = values[:2] = values[
        count // 2 : count // 2 + 90
    ] = nan
    return values


def run_scan(indicator, values, per_day, split_points=()):
    (recurrence,) = indicator.recurrences
    state = list(recurrence.start)
    days = (np.arange(len(values)) // per_day).astype(float)
    levels = []
    for start, end in pairwise([0, *sorted(split_points), len(values)]):
        state, chunk_levels = recurrence.step(state, values[start:end], days[start:end])
        levels += list(chunk_levels)
    return np.array(state, float), np.array(levels)


def reference_ema(values, alpha):
    level, bars_since_update = nan, 0
    for value in values:
        bars_since_update += 1
        if not isnan(value):
            weight = (1 - alpha) ** bars_since_update
            bars_since_update = 0
            level = (
                value
                if isnan(level)
                else (weight * level + alpha * value) / (weight + alpha)
            )
        yield level


def reference_smma(values, period):
    level, seen = nan, []
    for value in values:
        if not isnan(value):
            seen.append(value)
            level = (
                sum(seen) / period
                if len(seen) == period
                else (level * (period - 1) + value) / period
            )
        yield level


@pytest.mark.parametrize("per_day", BARS_PER_DAY)
@pytest.mark.parametrize("period", PERIODS)
def test_scan_matches_sequential_reference(period, per_day):
    values = prices(4_000)
    ema_references = reference_ema(values, 2 / (period + 1)), reference_ema(
        values, 1 / period
    )
    for average, expected in zip(
        AVERAGES, (*ema_references, reference_smma(values, period))
    ):
        np.testing.assert_allclose(
            run_scan(average(period), values, per_day)[1], list(expected), rtol=1e-13
        )


@settings(deadline=None, database=None)
@given(
    *map(st.sampled_from, (AVERAGES, PERIODS, BARS_PER_DAY)),
    st.lists(st.integers(0, 3_000), max_size=12),
)
def test_chunked_scan_matches_single_pass_exactly(
    average, period, per_day, split_points
):
    values = prices(3_000, len(split_points))
    for single_pass, chunked in zip(
        *(
            run_scan(average(period), values, per_day, splits)
            for splits in ((), split_points)
        )
    ):
        np.testing.assert_array_equal(chunked, single_pass)


@pytest.mark.parametrize("average", AVERAGES)
@pytest.mark.parametrize("slope", [0.0, 0.05])
def test_state_converges_on_linear_trend_regardless_of_initial_values(average, slope):
    linear_trend = 3_000 + slope * np.arange(4 * 375)
    high_start_state, low_start_state = (
        run_scan(average(), np.append(prices(375) * scale, linear_trend), 375)[0]
        for scale in (9, 0.1)
    )
    assert high_start_state.tobytes() == low_start_state.tobytes()


def test_ema_keeps_relative_precision_when_decaying_to_zero():
    values = np.append([5.0, 1e12], np.zeros(3_000))
    np.testing.assert_allclose(
        run_scan(ta.ema(), values, 375)[1],
        list(reference_ema(values, 2 / 15)),
        rtol=1e-11,
    )


@pytest.mark.parametrize("average", AVERAGES)
@pytest.mark.parametrize("count", [0, 3])
def test_empty_or_all_nan_input_keeps_initial_state_and_returns_nan(average, count):
    state, levels = run_scan(average(), np.full(count, nan), 375)
    np.testing.assert_array_equal(state, average().recurrences[0].start)
    assert len(levels) == count and np.isnan(levels).all()
