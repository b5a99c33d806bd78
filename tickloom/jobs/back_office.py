"""Batch jobs for account order books, positions and funds."""

from functools import partial

from pyspark.sql import DataFrame

from tickloom.operators import accounts, orders
from tickloom.operators.skew import latest
from tickloom.sources.scratch import cached
from tickloom.sources.store import Store


def export_order_history(polls: DataFrame, store: Store) -> DataFrame:
    """Upsert a batch of polls into ``order_history`` and return it. An older poll never replaces a newer one.

    Only the batch is written, partitioned by poll date. Rows are deduplicated on read, keeping the highest
    ``row_id`` for each order.
    """
    deduplicate = partial(latest, key="oms_order_id", order="row_id")
    history_table = store.table("order_history", "poll_date").accumulate(
        orders.order_history(polls), deduplicate
    )
    return deduplicate(history_table.read()).drop("row_id", "poll_date")


def split_positions(responses: DataFrame, store: Store) -> DataFrame:
    """Write and return ``positions``, partitioned by state (open or closed).

    Responses without a position book go to ``rejected_position_responses``.
    """
    with cached(accounts.parse_list_responses(responses, "positions")) as parsed_df:
        store.table("rejected_position_responses").replace(
            accounts.rejected_responses(parsed_df)
        )
        return (
            store.table("positions", "state")
            .replace(accounts.net_positions(parsed_df))
            .read()
        )


def report_funds(responses: DataFrame, store: Store) -> DataFrame:
    """Write and return ``cash_positions``. Responses without a funds list go to ``rejected_funds_responses``."""
    with cached(accounts.parse_list_responses(responses, "funds")) as parsed_df:
        store.table("rejected_funds_responses").replace(
            accounts.rejected_responses(parsed_df)
        )
        return (
            store.table("cash_positions")
            .replace(accounts.cash_positions(parsed_df))
            .read()
        )
