"""Queries that run a streaming job over recorded data and return its final table.

Jobs that require ordered input are replayed in chunks, stopping and restarting between chunks.
The other jobs stream directly from the input table's files.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor

from tickloom.functions.clock import DAY, date_of, epoch_seconds
from tickloom.operators.ticks import MAX_TICK_DELAY
from tickloom.plans import RUN_DATE
from tickloom.sources.store import Store
from tickloom.sources.tables import Inputs, read_table
from tickloom.strategy import universe
from tickloom.strategy.settings import Settings
from tickloom.streaming.crosscheck import FeedCrosscheck
from tickloom.streaming.feed import FeedDecoder, QuoteBook
from tickloom.streaming.finished_bars import FinishedBars
from tickloom.streaming.indicators import LiveIndicators
from tickloom.streaming.orders import OrderChanges
from tickloom.streaming.reorder import ReorderBuffer
from tickloom.streaming.replay import deliver, replay
from tickloom.streaming.silences import FeedGapDetector
from tickloom.streaming.strategy import (
    IntrabarStrategy,
    LiveStrategy,
    read_open_positions,
)
from tickloom.streaming.ticks import AtmChanges, LastPrices, LiveBars


def _build_replay_job(
    job_class: type[LiveStrategy], inputs: Inputs, run_date: date, settings: Settings
) -> LiveStrategy:
    (first_day,) = inputs["ticks"].agg(date_of(F.min("received_at"))).first()
    return job_class(Store.scratch(inputs.spark), inputs, run_date, settings, first_day)


def _replay_strategy(
    job_class: type[LiveStrategy], inputs: Inputs, run_date: date, settings: Settings
) -> DataFrame:
    return replay(
        _build_replay_job(job_class, inputs, run_date, settings), inputs["ticks"], "seq"
    )


def _load_subscriptions(inputs: Inputs) -> DataFrame:
    return universe.filter_tradable(
        universe.validate_watchlist(inputs["watchlist"], inputs["instruments"])
    )


def live_strategy_stream(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return the live strategy's orders, evaluating signals on completed one-minute bars."""
    return _replay_strategy(LiveStrategy, Inputs(spark, data_dir), run_date, settings)


def intrabar_strategy_stream(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return the live strategy's orders, evaluating signals every second on the in-progress bar."""
    return _replay_strategy(
        IntrabarStrategy, Inputs(spark, data_dir), run_date, settings
    )


def stream_open_positions(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return daily noon snapshots of the live strategy's open positions, read from Spark's state store."""
    inputs = Inputs(spark, data_dir)
    job = _build_replay_job(LiveStrategy, inputs, run_date, settings)
    snapshots = job.store.table("noon_positions", "session_date")
    for epoch_day, stream in deliver(
        inputs["ticks"], job.source, floor(epoch_seconds("received_at") / DAY + 0.5)
    ):
        snapshots.write_partition(
            read_open_positions(job.catch_up(stream).store),
            date(1970, 1, 1) + timedelta(epoch_day),
        )
    return snapshots.read(
        read_open_positions(job.store).schema.add("session_date", "date")
    )


def stream_ordered_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore tick arrival order within a two-minute window, deduplicating ticks and counting their copies."""
    return replay(
        ReorderBuffer(Store.scratch(spark), "ticks", MAX_TICK_DELAY),
        read_table(spark, data_dir, "ticks"),
        "seq",
    )


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps during the trading session in which a subscribed future had no ticks for over three minutes."""
    inputs = Inputs(spark, data_dir)
    return replay(
        FeedGapDetector(Store.scratch(spark), _load_subscriptions(inputs)),
        inputs["ticks"],
        "seq",
    )


def stream_feed_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price in the order broker's feed with the latest tick for the same contract."""
    inputs = Inputs(spark, data_dir)
    job = FeedCrosscheck(
        Store.scratch(spark),
        inputs.stream("ticks"),
        inputs["instruments"],
        inputs["contract_master"],
    )
    return replay(job, inputs["feed_messages"], "msg_seq")


def stream_tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of one-minute bars, where late ticks update the bar they belong to."""
    inputs = Inputs(spark, data_dir)
    return (
        LiveBars(Store.scratch(spark), inputs["instruments"])
        .catch_up(inputs.stream("ticks"))
        .result()
    )


def stream_finished_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time ticks into one-minute bars, emitting each bar once it is final."""
    inputs = Inputs(spark, data_dir)
    return replay(
        FinishedBars(Store.scratch(spark), inputs["instruments"]),
        inputs["ticks"],
        "seq",
    )


def stream_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of last traded prices."""
    inputs = Inputs(spark, data_dir)
    return (
        LastPrices(Store.scratch(spark), inputs["instruments"])
        .catch_up(inputs.stream("ticks"))
        .result()
    )


def stream_atm_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes in each subscribed symbol's at-the-money strike so option subscriptions can be updated."""
    inputs = Inputs(spark, data_dir)
    job = AtmChanges(
        Store.scratch(spark), _load_subscriptions(inputs), inputs["contract_master"]
    )
    return replay(job, inputs["ticks"], "seq")


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update indicators incrementally as completed minute bars arrive, without recomputing history."""
    return replay(
        LiveIndicators(Store.scratch(spark)),
        read_table(spark, data_dir, "minute_bars"),
        epoch_seconds("ts"),
    )


def stream_feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the broker's JSON feed into typed rows, routed by message type."""
    return (
        FeedDecoder(Store.scratch(spark))
        .catch_up(Inputs(spark, data_dir).stream("feed_messages"))
        .result()
    )


def stream_quote_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct full quotes from a delta feed that sends only changed fields."""
    return (
        QuoteBook(Store.scratch(spark))
        .catch_up(Inputs(spark, data_dir).stream("feed_messages"))
        .result()
    )


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert polled order book snapshots into an order change log."""
    return replay(
        OrderChanges(Store.scratch(spark)),
        read_table(spark, data_dir, "order_book"),
        "row_id",
    )
