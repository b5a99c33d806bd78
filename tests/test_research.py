"""Compare implied volatility, trend legs and rank correlations with reference implementations."""

from itertools import product
from math import log, sqrt
from pathlib import Path
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.builders import at, bar, random_bars, table, values
from tests.comparing import assert_same_rows, run_duckdb_query
from tickloom.operators.research import (
    indicator_rank_correlations,
    rank_correlation,
    trend_legs,
)
from tickloom.operators.skew import HOT_KEY_ROWS_SETTING
from tickloom.operators.volatility import with_implied_volatility
from tickloom.plans import contracts, contracts_sql
from tickloom.sources.scratch import workspace


def solve_iv_by_bisection(premium, forward, strike, is_call, years):
    sign = 1 if is_call else -1
    norm_cdf = NormalDist().cdf
    if not forward or years <= 0:
        return None, None
    if (
        min(
            premium - max(sign * (forward - strike), 0),
            (forward if is_call else strike) - premium,
        )
        <= 0.001
    ):
        return None, None
    low, high = 0.0, 40.0
    for _ in range(70):
        total_vol = (low + high) / 2
        d1 = log(forward / strike) / total_vol + total_vol / 2
        model_price = sign * (
            forward * norm_cdf(sign * d1) - strike * norm_cdf(sign * (d1 - total_vol))
        )
        low, high = (total_vol, high) if model_price < premium else (low, total_vol)
    return total_vol / sqrt(years), sign * norm_cdf(sign * d1)


def test_implied_volatility_matches_bisection_on_recorded_quotes(spark, medium_data):
    actual = contracts.implied_volatility(spark, medium_data).toArrow()
    assert_same_rows(
        actual.drop_columns(["iv", "delta"]),
        run_duckdb_query(contracts_sql.VOLATILITY_INPUTS, medium_data),
    )
    nfo_contracts = run_duckdb_query(
        "SELECT * FROM contract_master WHERE exch = 'NFO'", medium_data
    ).to_pylist()
    terms_by_token = {
        row["token"]: (row["strike_price"], row["option_type"] == "CE")
        for row in nfo_contracts
    }
    assert 0 < actual["iv"].null_count < len(actual)
    for row in actual.to_pylist():
        expected = solve_iv_by_bisection(
            row["premium"], row["forward"], *terms_by_token[row["token"]], row["years"]
        )
        assert (row["iv"], row["delta"]) == pytest.approx(expected, abs=1e-6)


def test_implied_volatility_near_no_arbitrage_bounds(spark):
    rows = [
        (
            max((forward - strike) * (1 if is_call else -1), 0) + time_value,
            forward,
            strike,
            is_call,
            years,
        )
        for forward, strike in [
            (100.0, 100.0),
            (50_000.0, 0.5),
            (0.5, 50_000.0),
            (22_000.0, 22_000.05),
            (90.0, 100.0),
        ]
        for time_value in (
            0.0005,
            0.0011,
            0.2,
            min(forward, strike) - 0.0011,
            min(forward, strike),
        )
        for is_call in (True, False)
        for years in (-1.0, 0.0, 1e-5, 2.0)
    ]
    columns = ["premium", "forward", "strike", "is_call", "years"]
    for row in with_implied_volatility(
        spark.createDataFrame([*rows, (1.0, None, 1.0, True, 1.0)], columns)
    ).collect():
        assert row[-2:] == pytest.approx(solve_iv_by_bisection(*row[:-2]), abs=1e-6)


def test_trend_legs_match_hand_computed_values(spark):
    # With period 1 and multiplier 0.5, downtrends start at bars 2 and 6, and an uptrend starts at bar 4.
    closes = [100.0, 99.0, 98.0, 110.0, 111.0, 90.0]
    bars = [
        bar(f"09:{15 + n}", close + 0.5, close + 1, close - 1, close)
        for n, close in enumerate(closes)
    ]
    legs = trend_legs(
        table(spark, "minute_bars", [*bars, bars[3], bar("09:30", 1.0)]),
        period=1,
        multiplier=0.5,
    )
    assert values(legs.drop("instrument_token", "end_ts")) == [
        (at("09:16"), "down", 2, 99.5, 100, 97, 98, 98.5, 111.5, -13),
        (at("09:18"), "up", 2, 110.5, 112, 109, 111, 111.5, None, None),
        (at("09:20"), "down", 1, 90.5, 91, 89, 90, None, None, None),
    ]


@pytest.mark.parametrize("hot_key_rows", [250_000, 200])
def test_rank_correlation_matches_pandas(spark, configure, hot_key_rows):
    configure(HOT_KEY_ROWS_SETTING, hot_key_rows)
    noise = np.random.default_rng(1).normal(size=(2, 3_000))
    pdf = pd.DataFrame(
        {
            "key": np.arange(3_000) % 7 // 5,
            "x": noise[0].clip(0),
            "y": noise.sum(axis=0).round(1),
        }
    )
    pdf.loc[:9, ["key", "x"]] = 2, 4.0
    actual = values(rank_correlation(spark.createDataFrame(pdf), "key", "x", "y"))
    expected = [
        (key, len(group), group.x.rank().corr(group.y.rank()))
        for key, group in pdf[pdf.key < 2].groupby("key")
    ]
    assert actual == [*map(pytest.approx, expected), (2, 10, None)]


def test_rank_correlation_drops_nulls_pairwise(spark, configure):
    configure(HOT_KEY_ROWS_SETTING, 200)
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        rng.normal(size=(3_000, 4)).cumsum(axis=1).round(2), columns=list("abxy")
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2).assign(
        key=np.resize(["some", "some", None], 3_000)
    )
    pdf.loc[pdf.key.isna(), "b"] = None
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(3)
    actual = values(rank_correlation(df, "key", ["a", "b"], ["x", "y"]))
    expected = [
        (
            key,
            left_col,
            right_col,
            len(complete_rows),
            complete_rows.rank().corr().iloc[0, 1],
        )
        for key, group in [
            (None, pdf[pdf.key.isna()]),
            ("some", pdf.dropna(subset="key")),
        ]
        for left_col, right_col in product("ab", "xy")
        if len(complete_rows := group[[left_col, right_col]].dropna())
    ]
    assert actual == [pytest.approx(row, abs=1e-12) for row in expected]


def test_indicator_correlations_materialize_each_bar_once_across_indicators_and_horizons(
    spark,
):
    bars = [
        row for token in range(1, 11) for row in random_bars(1_000, token, per_day=500)
    ]
    with workspace(spark) as scratch_dir:
        correlations = indicator_rank_correlations(
            table(spark, "minute_bars", bars)
        ).collect()
        stored_bytes = sum(
            path.stat().st_size
            for path in Path(scratch_dir.removeprefix("file:")).rglob("*.parquet")
        )
    assert len(correlations) == 2 * 4 * 3 and 0 < stored_bytes < 60 * len(bars)
