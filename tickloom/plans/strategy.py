"""Queries for each stage of the strategy pipeline, from the watchlist to orders and performance reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.jobs import strategy_runs, trading_day
from tickloom.operators import feed
from tickloom.plans import RUN_DATE
from tickloom.sources import csv_files
from tickloom.sources.scratch import materialize_with_stats
from tickloom.sources.store import Store
from tickloom.sources.tables import Inputs
from tickloom.strategy import reports, signals, universe
from tickloom.strategy.backtest import Backtest
from tickloom.strategy.settings import HISTORY_DAYS, Settings


def _load_subscriptions(inputs: Inputs) -> DataFrame:
    return materialize_with_stats(
        universe.filter_tradable(
            universe.validate_watchlist(inputs["watchlist"], inputs["instruments"])
        )
    )


def session_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol in the watchlist file with its current futures contract and tradability status."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    csv_files.write_watchlist(inputs["watchlist"], store.path("watchlist_file"))
    watchlist = csv_files.read_watchlist(
        spark, store.path("watchlist_file"), csv_files.LINE_END
    )
    return trading_day.set_up_session(watchlist, inputs["instruments"], store)


def history_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Load the subscribed futures' recent history twice to exercise idempotency, and return the stored bars."""
    subscriptions = _load_subscriptions(Inputs(spark, data_dir))
    store = Store.scratch(spark)
    minute_bars = Inputs(spark, data_dir, checked=True)["minute_bars"]
    trading_day.load_history(minute_bars, subscriptions, store, run_date, days)
    return trading_day.load_history(
        minute_bars, subscriptions, store, run_date, days
    ).read()


def merge_history_live(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge each subscribed symbol's stored history with its live bars."""
    inputs = Inputs(spark, data_dir)
    return trading_day.merge_series(
        inputs, _load_subscriptions(inputs), Store.scratch(spark), run_date
    )


def entry_signals(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the candles that confirm a reversal after a Bollinger Band breakout."""
    return signals.find_entry_signals(
        Backtest.prepare(Inputs(spark, data_dir), run_date).series
    )


def trade_lifecycle(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each trade with its entry, stop loss, trailing stop and exit."""
    return Backtest.prepare(Inputs(spark, data_dir), run_date).trades()


def trade_event_log(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the audit log of entries, trailing stop updates and exits."""
    return strategy_runs.write_event_log(
        Backtest.prepare(Inputs(spark, data_dir), run_date), Store.scratch(spark)
    )


def strategy_replay(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the option orders that the strategy would have placed."""
    return strategy_runs.replay_strategy(data_dir, Store.scratch(spark), run_date)


def strategy_performance(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute daily P&L, cumulative P&L and drawdown per symbol, in points."""
    return reports.compute_daily_performance(trade_lifecycle(spark, data_dir, run_date))


def strategy_parameter_sweep(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank nine combinations of Bollinger Band period and multiplier by P&L for each symbol."""
    backtest = Backtest.prepare(Inputs(spark, data_dir), run_date)
    param_grid = [
        Settings(period, multiplier)
        for period in (10, 20, 30)
        for multiplier in (1, 2, 3)
    ]
    ranked = reports.compare_settings(
        backtest.series, backtest.subscriptions, param_grid
    )
    return ranked.withColumn("band_multiplier", col("band_multiplier").cast("int"))


def signal_forward_returns(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute forward returns in points 5, 15 and 30 bars after each entry signal."""
    return reports.compute_forward_returns(
        Backtest.prepare(Inputs(spark, data_dir), run_date).series, (5, 15, 30)
    )


def trade_excursions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each trade's maximum favorable and adverse excursion (MFE and MAE)."""
    backtest = Backtest.prepare(Inputs(spark, data_dir), run_date)
    return reports.compute_excursions(backtest.trades(), backtest.series)


def strategy_option_pnl(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each trade's cash P&L from the option premiums quoted in the broker's feed."""
    inputs = Inputs(spark, data_dir)
    orders = Backtest.prepare(inputs, run_date).orders(inputs["contract_master"])
    return reports.compute_option_pnl(orders, feed.decode(inputs["feed_messages"]))
