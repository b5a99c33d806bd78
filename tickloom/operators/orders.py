"""Order state, slippage and fill matching, derived from polled snapshots of the broker's order book."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tickloom.functions import clock, text
from tickloom.operators.feed import with_last_quote
from tickloom.operators.joins import fan_out, lookup_join
from tickloom.operators.skew import Ordering, latest
from tickloom.sources.schemas import require_columns
from tickloom.sources.scratch import checkpoint

# Maps output column names to the broker's order fields.
ORDER_FIELDS = {
    "oms_order_id": "nstordno",
    "client_id": "user_id",
    "exchange": "exchange",
    "trading_symbol": "trsym",
    "transaction_type": "trantype",
    "product": "pcode",
    "validity": "validity",
    "order_status": "status",
    "quantity": "qty",
    "filled_quantity": "fillshares",
    "disclosed_quantity": "dscqty",
    "price_to_fill": "prc",
    "trigger_price": "trgprc",
    "average_price": "avgprc",
    "exchange_time": "orderentrytime",
    "exchange_order_id": "exchordid",
    "nest_request_id": "requestid",
    "rejection_reason": "rejreason",
    "order_tag": "remarks",
}

FINAL_STATUSES = ("complete", "rejected", "cancelled")

# Buys and sells offset each other within one account, contract and product.
BOOK_KEY = ["user_id", "exchange", "trsym", "pcode"]


def get_latest_orders(polls: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields from each order's latest poll."""
    return latest(
        polls.select("nstordno", "row_id", *fields), "nstordno", "row_id"
    ).drop("row_id")


def order_history(polls: DataFrame) -> DataFrame:
    """Return each order's latest poll, renamed per `ORDER_FIELDS`, with its ``row_id`` and ``poll_date``."""
    require_columns(polls, ["row_id", "polled_at", *ORDER_FIELDS.values()])
    aliases = (f"{field} AS {name}" for name, field in ORDER_FIELDS.items())
    return latest(
        polls.selectExpr(*aliases, "row_id", "date(polled_at) AS poll_date"),
        "oms_order_id",
        "row_id",
    )


def find_orders(requests: DataFrame, polls: DataFrame) -> DataFrame:
    """Look up the current order state for each request by ``order_no``."""
    fields = (
        "user_id",
        "sym",
        "trsym",
        "trantype",
        "status",
        "qty",
        "fillshares",
        "avgprc",
    )
    orders = get_latest_orders(polls, *fields).withColumn("order_no", col("nstordno"))
    joined = lookup_join(requests.select("request_id", "order_no"), orders, "order_no")
    return joined.selectExpr("request_id", "nstordno IS NOT NULL AS found", *fields)


def orders_by_symbol(polls: DataFrame) -> DataFrame:
    """Return order numbers in first-seen order and counts by current status, per account and underlying."""
    orders = polls.groupBy("nstordno").agg(
        expr("min(row_id) AS first_seen"),
        expr("max_by(struct(user_id, sym, lower(status) AS status), row_id) AS now"),
    )
    return (
        orders.select("nstordno", "first_seen", "now.*")
        .filter("sym IS NOT NULL")
        .groupBy("user_id", "sym")
        .agg(
            expr(
                "sort_array(collect_list(struct(first_seen, nstordno))).nstordno AS order_numbers"
            ),
            expr("count(*) AS n_orders"),
            *(
                expr(f"count_if(status = '{status}') AS n_{status}")
                for status in FINAL_STATUSES
            ),
            expr(f"count(*) - count_if(status IN {FINAL_STATUSES}) AS n_working"),
        )
    )


def related_orders(requests: DataFrame, polls: DataFrame) -> DataFrame:
    """For each request, return all orders with the same account and underlying as the requested order."""
    orders = checkpoint(
        get_latest_orders(polls, "user_id", "sym", "trsym", "status").filter(
            "sym IS NOT NULL"
        )
    )
    order_keys = orders.selectExpr("nstordno AS order_no", "user_id", "sym")
    matched_requests = lookup_join(
        requests.select("request_id", "order_no"), order_keys, "order_no", "inner"
    )
    return fan_out(matched_requests, orders, ["user_id", "sym"]).selectExpr(
        "request_id",
        "nstordno",
        "sym",
        "trsym",
        "status",
        "nstordno = order_no AS is_requested",
    )


def compute_slippage(
    polls: DataFrame, contracts: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Compute each completed order's slippage against the last same-day quote as of entry. Positive is a worse fill."""
    orders = get_latest_orders(
        polls, "status", "exchange", "trsym", "trantype", "avgprc", "orderentrytime"
    )
    tokens = (
        contracts.groupBy("exch", "trading_symbol")
        .agg(F.min("token"))
        .toDF("exchange", "trsym", "token")
    )
    fills = lookup_join(
        orders.filter("lower(status) = 'complete'"), tokens, ["exchange", "trsym"]
    ).select(
        "nstordno",
        "trantype",
        "exchange",
        "token",
        expr("string(token) AS feed_token"),
        text.day_first_timestamp("orderentrytime").alias("entered_at"),
        text.decimal_number("avgprc").alias("fill_price"),
    )
    with_quotes = with_last_quote(
        checkpoint(fills),
        quotes,
        ["exchange", "feed_token"],
        "entered_at",
        same_day=True,
    )
    return with_quotes.selectExpr(
        "nstordno",
        "entered_at",
        "token",
        "fill_price",
        "quote.ltp AS market_price",
        "CASE trantype WHEN 'B' THEN fill_price - market_price WHEN 'S' THEN market_price - fill_price END AS slippage",
    )


def _get_fills(polls: DataFrame) -> DataFrame:
    """Return orders whose latest poll has a filled quantity and a valid price and entry time, regardless of status."""
    orders = get_latest_orders(
        polls, *BOOK_KEY, "trantype", "fillshares", "avgprc", "orderentrytime"
    )
    parsed = orders.select(
        "nstordno",
        *BOOK_KEY,
        "trantype",
        when(~col("fillshares").contains("."), text.small_count("fillshares")).alias(
            "units"
        ),
        text.decimal_number("avgprc").alias("price"),
        clock.epoch_seconds(text.day_first_timestamp("orderentrytime")).alias(
            "entered"
        ),
    )
    return parsed.dropna().filter("trantype IN ('B', 'S') AND units > 0 AND price > 0")


def match_fills(polls: DataFrame) -> DataFrame:
    """Match buys to sells FIFO within each book, returning one row per order pair with ``qty`` and ``pnl``.

    Open quantity produces a row with a null opposite order. Each side's cumulative quantities define breakpoints, and
    the interval between consecutive breakpoints maps to one buy and one sell, which avoids joining buys to sells.
    """
    fills = checkpoint(_get_fills(polls))
    time_order = Ordering.of(
        fills, [*BOOK_KEY, "trantype"], "entered", ties=["nstordno"]
    )
    cumulative = time_order.with_running_total(fills, "units", "upto")
    fill_ends = cumulative.selectExpr(
        *BOOK_KEY, "trantype", "upto", "struct(nstordno, price) AS fill"
    )
    origins = fills.selectExpr(*BOOK_KEY, "0L AS upto")
    breakpoints = fill_ends.unionByName(origins, allowMissingColumns=True).groupBy(
        *BOOK_KEY, "upto"
    )
    side_aggs = (F.max(when(col("trantype") == side, col("fill"))) for side in "BS")
    breakpoints = (
        breakpoints.agg(*side_aggs)
        .toDF(*BOOK_KEY, "upto", "buy", "sell")
        .withColumn("downwards", -col("upto"))
    )

    # In descending order, each breakpoint is the lower bound of an interval covered by the last preceding buy and sell.
    desc_order = (
        Ordering.of(breakpoints, BOOK_KEY, "downwards")
        if time_order.cuts
        else Ordering(BOOK_KEY, "downwards", [])
    )
    intervals = desc_order.with_last_before(
        breakpoints, {"top": "upto", "bought": "buy", "sold": "sell"}
    )
    return intervals.filter("top IS NOT NULL").selectExpr(
        "bought.nstordno AS buy_order",
        "sold.nstordno AS sell_order",
        *BOOK_KEY,
        "top - upto AS qty",
        "qty * (sold.price - bought.price) AS pnl",
    )
