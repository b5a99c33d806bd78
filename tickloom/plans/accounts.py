"""Queries on orders, positions, funds and profiles."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import back_office
from tickloom.operators import accounts, feed, order_entry, orders
from tickloom.operators.lookups import filter_by_kind
from tickloom.sources.store import Store
from tickloom.sources.tables import Inputs, read_table


def order_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest state of each order with descriptive column names."""
    return back_office.export_order_history(
        Inputs(spark, data_dir, checked=True)["order_book"], Store.scratch(spark)
    )


def order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the symbol and current state of each requested order."""
    inputs = Inputs(spark, data_dir)
    return orders.find_orders(
        filter_by_kind(inputs["lookup_requests"], "order"), inputs["order_book"]
    )


def orders_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders by account and underlying, with counts by status."""
    return orders.orders_by_symbol(read_table(spark, data_dir, "order_book"))


def related_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with the same account and underlying as each requested order."""
    inputs = Inputs(spark, data_dir)
    return orders.related_orders(
        filter_by_kind(inputs["lookup_requests"], "order"), inputs["order_book"]
    )


def order_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each completed order's slippage against the feed price at order entry."""
    inputs = Inputs(spark, data_dir)
    return orders.compute_slippage(
        inputs["order_book"],
        inputs["contract_master"],
        feed.decode(inputs["feed_messages"]),
    )


def realised_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each account's buys and sells in FIFO order, returning realised P&L and remaining open quantities."""
    return orders.match_fills(read_table(spark, data_dir, "order_book"))


def depth_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted spread and resting quantities per contract and day from the depth feed."""
    return feed.depth_liquidity(read_table(spark, data_dir, "feed_messages"))


def order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the broker message for each order request, or return its rejection reason."""
    return order_entry.build_order_messages(
        read_table(spark, data_dir, "order_requests")
    )


def basket_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the legs of each basket and flag whether the entire basket can be submitted."""
    return order_entry.build_basket_legs(read_table(spark, data_dir, "order_requests"))


def basket_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each valid basket as a single JSON array in the broker's format."""
    return order_entry.build_basket_messages(
        read_table(spark, data_dir, "order_requests")
    )


def net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each account's latest position book into open and closed positions."""
    return back_office.split_positions(
        read_table(spark, data_dir, "account_responses"), Store.scratch(spark)
    )


def position_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each open position to the latest feed price as of its position book's fetch time."""
    inputs = Inputs(spark, data_dir)
    positions = accounts.net_positions(
        accounts.parse_list_responses(inputs["account_responses"], "positions")
    )
    return accounts.value_positions(positions, feed.decode(inputs["feed_messages"]))


def funds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cash positions with their utilised and available margins."""
    return back_office.report_funds(
        read_table(spark, data_dir, "account_responses"), Store.scratch(spark)
    )


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse account profiles, including the exchanges enabled for each account."""
    return accounts.parse_profiles(read_table(spark, data_dir, "account_responses"))
