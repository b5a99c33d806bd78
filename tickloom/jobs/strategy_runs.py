"""Run the strategy over stored data and write its orders and audit trail, partitioned by session date."""

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickloom.functions.clock import date_of
from tickloom.operators.order_entry import build_order_messages
from tickloom.sources.scratch import checkpoint
from tickloom.sources.store import Store, Table
from tickloom.sources.tables import Inputs
from tickloom.strategy.backtest import Backtest
from tickloom.strategy.option_orders import ORDER_SCHEMA, to_order_requests
from tickloom.strategy.positions import select_event_log_columns
from tickloom.strategy.settings import DEFAULT_SETTINGS_FILE, Settings


def _overwrite_sessions(
    store: Store, table_name: str, df: DataFrame, backtest: Backtest
) -> Table:
    """Overwrite the partition of every replayed session, including sessions with no rows in this run."""
    with_session_date = df.withColumn("session_date", date_of("entry_ts"))
    sessions = backtest.series.select(date_of().alias("session_date"))
    return store.table(table_name, "session_date").replace_partitions(
        with_session_date, sessions
    )


def replay_strategy(
    data_dir: str,
    store: Store,
    run_date: date,
    settings_file: str | Path = DEFAULT_SETTINGS_FILE,
) -> DataFrame:
    """Validate the schema of every input, then write and return ``strategy_orders``.

    Trades whose option the broker does not list are reported in ``trades_without_contract``.
    """
    settings = Settings.from_csv(settings_file)
    inputs = Inputs(store.spark, data_dir, checked=True)
    contracts = inputs["contract_master"]
    backtest = Backtest.prepare(inputs, run_date)
    orders = checkpoint(backtest.orders(contracts, settings))
    unmatched_orders = orders.filter("action = 'BUY' AND token IS NULL")
    missing_contracts = unmatched_orders.select(
        "symbol", "entry_ts", "opt_type", "expiry", "strike"
    )
    _overwrite_sessions(store, "trades_without_contract", missing_contracts, backtest)
    return (
        _overwrite_sessions(store, "strategy_orders", orders, backtest)
        .read()
        .drop("session_date")
    )


def write_event_log(
    backtest: Backtest, store: Store, settings: Settings = Settings()
) -> DataFrame:
    """Write and return ``trade_events``: every entry, trailing mark update and exit."""
    events = select_event_log_columns(backtest.events(settings))
    return (
        _overwrite_sessions(store, "trade_events", events, backtest)
        .read()
        .drop("session_date")
    )


def read_orders_for_date(
    store: Store, run_date: date, source: str = "strategy_orders"
) -> DataFrame:
    """Read one date partition of a replay or live order table, without opening files from other partitions."""
    orders = store.table(source).read(f"{ORDER_SCHEMA}, session_date date")
    return orders.filter(col("session_date") == run_date).drop("session_date")


def queue_orders(
    store: Store, account_id: str, run_date: date, source: str = "strategy_orders"
) -> DataFrame:
    """Upsert one day's orders from the ``source`` table into ``outgoing_orders`` as broker messages for an account.

    A rerun adds only new orders. Orders that cannot be sent are included with the reason in ``problem``.
    """
    requests = to_order_requests(
        read_orders_for_date(store, run_date, source), account_id
    )
    messages = build_order_messages(requests).withColumn("session_date", lit(run_date))
    return (
        store.table("outgoing_orders", "session_date")
        .upsert(messages, key=["account_id", "request_id"])
        .read()
    )
