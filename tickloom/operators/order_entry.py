"""Validate order requests and convert them to the broker's message format. This module does not submit orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.functions.columns import first_matching_label, null_safe_isin
from tickloom.operators.joins import lookup_join
from tickloom.operators.skew import Ordering

# Codes accepted by the broker.
TRANSACTION_TYPES = ("BUY", "SELL")
ORDER_TYPES = ("MKT", "L", "SL", "SL-M")
LIMIT_ORDER_TYPES = ("L", "SL")
STOP_ORDER_TYPES = ("SL", "SL-M")
PRODUCT_TYPES = ("MIS", "CNC", "CO", "BO", "NRML")

# Maps each field of the broker's order message to a SQL expression over the request columns.
MESSAGE_FIELDS = {
    "complexty": "complexity",
    "discqty": "0",
    "exch": "exchange",
    "pCode": "product",
    "price": "coalesce(price, 0)",
    "prctyp": "order_type",
    "qty": "qty",
    "ret": "validity",
    "symbol_id": "string(token)",
    "trading_symbol": "trading_symbol",
    "transtype": "transaction_type",
    "stopLoss": "stop_loss",
    "target": "square_off",
    "trailing_stop_loss": "trailing_sl",
    "trigPrice": "trigger_price",
    "orderTag": "order_tag",
}


def build_order_messages(requests: DataFrame) -> DataFrame:
    """Return one row per request with its JSON ``message``, or the rejection reason in ``problem``.

    Derivatives cannot be held for delivery, so CNC on NFO and MCX is mapped to the overnight product NRML.
    Limit orders require a positive price, and stop orders require a positive trigger price.
    """
    rejection_rules = {
        "bad_transaction_type": ~null_safe_isin("transaction_type", TRANSACTION_TYPES),
        "no_instrument": expr(
            "exchange IS NULL OR token IS NULL OR trading_symbol IS NULL"
        ),
        "bad_quantity": expr("qty IS NULL OR qty < 1"),
        "bad_order_type": ~null_safe_isin("order_type", ORDER_TYPES),
        "bad_product_type": ~null_safe_isin("product_type", PRODUCT_TYPES),
        "no_price": expr(
            f"order_type IN {LIMIT_ORDER_TYPES} AND coalesce(price, 0) <= 0"
        ),
        "no_trigger": expr(
            f"order_type IN {STOP_ORDER_TYPES} AND coalesce(trigger_price, 0) <= 0"
        ),
    }
    fields = ", ".join(f"'{key}', {value}" for key, value in MESSAGE_FIELDS.items())
    return requests.withColumn(
        "problem", first_matching_label(rejection_rules)
    ).selectExpr(
        "request_id",
        "basket_id",
        "account_id",
        "IF(is_amo, 'AMO', 'regular') AS complexity",
        "IF(product_type = 'CNC' AND exchange IN ('NFO', 'MCX'), 'NRML', product_type) AS product",
        "IF(is_ioc, 'IOC', 'DAY') AS validity",
        "problem",
        f"IF(problem IS NULL, to_json(named_struct({fields}), map('ignoreNullFields', 'false')), NULL) AS message",
    )


def build_basket_legs(requests: DataFrame) -> DataFrame:
    """Return each basket's legs, numbered in ``request_id`` order. Any rejected leg makes the basket unsendable."""
    basket_requests = requests.filter("basket_id IS NOT NULL")
    legs = build_order_messages(basket_requests)
    baskets = legs.groupBy("basket_id").agg(
        expr("count(*) AS n_legs"), expr("count(problem) = 0 AS sendable")
    )
    numbered_legs = Ordering.of(basket_requests, "basket_id", "request_id").with_number(
        legs, "leg_no"
    )
    return lookup_join(numbered_legs, baskets, "basket_id", "inner").select(
        "basket_id",
        "leg_no",
        "n_legs",
        "request_id",
        "account_id",
        "sendable",
        "problem",
        "message",
    )


def build_basket_messages(requests: DataFrame) -> DataFrame:
    """Return ``n_legs`` and ``message``, a JSON array of the ordered legs, for each basket with no rejected legs.

    The broker takes a basket as one message, so each must fit in memory; ``build_basket_legs`` has no such limit.
    """
    legs = build_order_messages(requests.filter("basket_id IS NOT NULL"))
    rejected_baskets = legs.filter("problem IS NOT NULL").select("basket_id").distinct()
    sorted_messages = "sort_array(collect_list(struct(request_id, message))).message"
    return (
        lookup_join(legs, rejected_baskets, "basket_id", "left_anti")
        .groupBy("basket_id")
        .agg(
            expr("count(*) AS n_legs"),
            expr(f"'[' || array_join({sorted_messages}, ',') || ']' AS message"),
        )
    )
