"""Validate approximate aggregates against exact results, and models against held-out data."""

import numpy as np
import pandas as pd

from tests.builders import at, random_bars, table, values
from tests.comparing import assert_same_rows, run_duckdb_query
from tickloom.models import stop_out
from tickloom.models.range_forecast import forecast_ranges
from tickloom.models.regimes import learn_regimes
from tickloom.operators.bars import daily_bars
from tickloom.plans import RUN_DATE, bars, strategy_sql
from tickloom.sources.tables import Inputs, read_table
from tickloom.strategy.backtest import Backtest


def test_delay_percentiles_are_within_rank_error(spark, medium_data):
    ticks = pd.read_parquet(f"{medium_data}/ticks.parquet").drop_duplicates()
    ticks = ticks[ticks.received_at.dt.date == ticks.exchange_timestamp.dt.date]
    delays = (ticks.received_at - ticks.exchange_timestamp).dt.total_seconds()
    delays_by_window = {
        start: np.sort(group)
        for start, group in delays.groupby(ticks.received_at.dt.floor("15min"))
    }
    rows = bars.tick_delay_percentiles(spark, medium_data).collect()
    assert len(rows) == len(delays_by_window)
    for row in rows:
        sorted_delays = delays_by_window[row.window_start]
        assert (row.n_ticks, row.max_delay) == (len(sorted_delays), sorted_delays[-1])
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = np.array(
                [
                    np.floor((quantile - 0.002) * row.n_ticks),
                    np.ceil((quantile + 0.002) * row.n_ticks),
                ]
            )
            lower_bound, upper_bound = sorted_delays[
                ranks.clip(1, row.n_ticks).astype(int) - 1
            ]
            assert lower_bound <= estimate <= upper_bound


def test_active_instrument_estimates_are_close_to_exact_counts(spark, medium_data):
    ticks = pd.read_parquet(f"{medium_data}/ticks.parquet")
    estimates = (
        bars.active_instruments_estimate(spark, medium_data).toArrow().to_pandas()
    )
    for grain, freq in (("5min", "5min"), ("day", "D")):
        exact = ticks.groupby(ticks.received_at.dt.floor(freq)).instrument_token.agg(
            ["size", "nunique"]
        )
        actual = (
            estimates[estimates.grain == grain].set_index("window_start").sort_index()
        )
        assert actual.n_rows.to_dict() == exact["size"].to_dict()
        assert (
            (actual.n_instruments - exact["nunique"]).abs() <= 0.05 * exact["nunique"]
        ).all()


def test_range_forecast_is_competitive_with_baselines_on_test_split(
    spark, store, medium_data
):
    reference = (
        pd.read_parquet(f"{medium_data}/minute_bars.parquet")
        .drop(columns="volume")
        .dropna()
        .drop_duplicates()
    )
    reference = reference[reference.close > 0].sort_values(["instrument_token", "ts"])
    reference["width"] = (reference.high - reference.low) / reference.close
    reference["recent"] = reference.groupby("instrument_token").width.transform(
        lambda w: w.rolling(15, min_periods=1).mean()
    )
    widths_by_day = reference.groupby(["instrument_token", reference.ts.dt.date]).width
    reference["outcome"] = widths_by_day.transform(
        lambda w: w.rolling(15).mean().shift(-15)
    )

    forecast = forecast_ranges(
        read_table(spark, medium_data, "minute_bars"), store, at("2024-03-22").date()
    )
    merged = forecast.toArrow().to_pandas().merge(reference.dropna(), how="outer")
    np.testing.assert_allclose(
        merged.actual, merged.outcome, atol=1e-12, equal_nan=False
    )
    assert (merged.predicted >= 0).all()
    test_set = merged[merged.split == "test"]
    errors = [
        (test_set[column] - test_set.actual).abs().mean()
        for column in ("predicted", "recent", "width")
    ]
    assert errors[0] <= 1.1 * errors[1] and errors[0] < errors[2]
    reported = (
        spark.read.parquet(store.path("range_forecast_errors"))
        .where("split = 'test'")
        .first()
    )
    np.testing.assert_allclose(reported[2:], errors)


def test_range_forecast_has_no_lookahead_bias(spark, store):
    history = random_bars(200)
    perturbed = history[:170] + [
        {**row, "high": row["high"] + 50} for row in history[170:]
    ]
    forecasts_before_change = [
        forecast_ranges(
            table(spark, "minute_bars", rows), store, history[100]["ts"].date()
        )
        .where(f"ts < '{history[170]['ts']}'")
        .drop("actual")
        .toArrow()
        for rows in (history, perturbed)
    ]
    assert_same_rows(*forecasts_before_change, tolerance=1e-12)


def test_stop_out_model_beats_base_rate(spark, store, medium_data):
    examples = stop_out.build_examples(
        Backtest.prepare(Inputs(spark, medium_data), RUN_DATE), RUN_DATE
    )
    scored = stop_out.estimate_stop_outs(examples, store).toArrow()
    labels_sql = f"""
        SELECT symbol, entry_ts, if(entry_ts < '{RUN_DATE}', 'train', 'test') AS split, reason = 'SL HIT' AS stopped
        FROM ({strategy_sql.TRADE_LIFECYCLE})"""
    assert_same_rows(
        scored.drop_columns("probability"), run_duckdb_query(labels_sql, medium_data)
    )

    scored_pdf = scored.to_pandas()
    base_rate = scored_pdf[scored_pdf.split == "train"].stopped.mean()
    for split, _, *reported in spark.read.parquet(
        store.path("stop_out_losses")
    ).collect():
        split_pdf = scored_pdf[scored_pdf.split == split]
        log_losses = [
            -np.log(np.where(split_pdf.stopped, p, 1 - p)).mean()
            for p in (split_pdf.probability, base_rate)
        ]
        np.testing.assert_allclose(reported, log_losses)
        assert log_losses[0] < log_losses[1]


def test_stop_out_model_falls_back_on_single_class_training_data(spark, store):
    trades = [
        ("A", at("09:15"), "train", True, [0.1]),
        ("A", at("09:20"), "test", False, [0.9]),
    ]
    schema = "symbol string, entry_ts timestamp_ntz, split string, stopped boolean, inputs array<double>"
    scored = stop_out.estimate_stop_outs(spark.createDataFrame(trades, schema), store)
    assert values(scored, "probability") == [0.5, 0.5]


def test_regime_clusters_are_compact_and_converged(spark, store, medium_data):
    days = (
        learn_regimes(daily_bars(read_table(spark, medium_data, "minute_bars")), store)
        .toArrow()
        .to_pandas()
    )
    points = days[["open_pos", "close_pos"]].to_numpy()
    centroids = days.groupby("regime")[["open_pos", "close_pos"]].mean().to_numpy()
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4
    assert (np.diff(centroids[:, 1] - centroids[:, 0]) > 0).all()
    assert (distances.argmin(axis=1) == days.regime).mean() >= 0.97
    assert (
        distances[np.arange(len(days)), days.regime].sum()
        <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    stored_centroids = values(spark.read.parquet(store.path("regime_centres")))
    np.testing.assert_allclose([row[1:3] for row in stored_centroids], centroids)
    assert sum(row[3] for row in stored_centroids) == len(days)
