import json

from tests.builders import at, table, values
from tickloom.operators.order_entry import (
    build_basket_legs,
    build_basket_messages,
    build_order_messages,
)
from tickloom.sources.schemas import check_schema
from tickloom.strategy.option_orders import ORDER_SCHEMA, to_order_requests

# Synthetic order used as the base for test requests.
ORDER = dict(
    account_id="A",
    exchange="NFO",
    token=7,
    trading_symbol="X",
    transaction_type="BUY",
    order_type="MKT",
    product_type="CNC",
    qty=50,
)


def make_order_requests(spark, *overrides):
    return table(
        spark,
        "order_requests",
        [
            {**ORDER, "request_id": n, **override}
            for n, override in enumerate(overrides)
        ],
    )


def test_message_includes_all_fields_and_escapes_special_characters(spark):
    tag = 'größe "1"\n\\'
    (row,) = build_order_messages(
        make_order_requests(spark, dict(order_tag=tag, is_amo=True, square_off=2.5))
    ).collect()
    assert json.loads(row.message) == {
        **{
            "complexty": "AMO",
            "discqty": 0,
            "exch": "NFO",
            "pCode": "NRML",
            "price": 0,
            "prctyp": "MKT",
            "qty": 50,
        },
        **{
            "ret": "DAY",
            "symbol_id": "7",
            "trading_symbol": "X",
            "transtype": "BUY",
            "stopLoss": None,
        },
        **{
            "target": 2.5,
            "trailing_stop_loss": None,
            "trigPrice": None,
            "orderTag": tag,
        },
    }


def test_cnc_maps_to_nrml_only_for_derivatives(spark):
    overrides = (
        dict(exchange="MCX", is_ioc=True),
        dict(exchange="NSE"),
        dict(product_type="MIS"),
    )
    messages_df = build_order_messages(make_order_requests(spark, *overrides))
    expected = [
        (0, "NRML", "IOC", "regular"),
        (1, "CNC", "DAY", "regular"),
        (2, "MIS", "DAY", "regular"),
    ]
    assert (
        values(messages_df, "request_id", "product", "validity", "complexity")
        == expected
    )


def test_invalid_requests_have_rejection_reason_and_no_message(spark):
    cases = [
        (dict(transaction_type="buy", qty=None), "bad_transaction_type"),
        (dict(token=None), "no_instrument"),
        (dict(qty=0), "bad_quantity"),
        (dict(order_type=None), "bad_order_type"),
        (dict(product_type=""), "bad_product_type"),
        (dict(order_type="L"), "no_price"),
        (dict(order_type="SL", price=0.0, trigger_price=9.0), "no_price"),
        (dict(order_type="SL", price=9.0), "no_trigger"),
        (dict(order_type="SL-M", trigger_price=0.0), "no_trigger"),
    ]
    messages_df = build_order_messages(
        make_order_requests(spark, *(override for override, _ in cases))
    )
    assert values(messages_df, "request_id", "problem", "message") == [
        (n, reason, None) for n, (_, reason) in enumerate(cases)
    ]


def test_strategy_orders_convert_to_market_orders(spark):
    entry = (
        "NIFTY",
        at("09:15"),
        "BUY",
        at("09:15"),
        "Entry",
        "CE",
        at("2024-03-28").date(),
        150.0,
    )
    orders = spark.createDataFrame(
        [(*entry, 7, "X", 100), (*entry, None, None, None)], ORDER_SCHEMA
    )
    messages_df = build_order_messages(
        check_schema(to_order_requests(orders, "A"), "order_requests")
    )
    (_, message), rejected = values(messages_df, "problem", "message")
    assert (
        json.loads(message).items()
        >= {"prctyp": "MKT", "pCode": "NRML", "qty": 100, "transtype": "BUY"}.items()
    )
    assert rejected == ("no_instrument", None)


def test_invalid_leg_makes_entire_basket_unsendable(spark):
    legs = build_basket_legs(
        make_order_requests(
            spark, dict(basket_id=1), dict(basket_id=2), {}, dict(basket_id=1, qty=None)
        )
    )
    expected = [(1, 1, 2, 0, False), (1, 2, 2, 3, False), (2, 1, 1, 1, True)]
    assert (
        values(legs, "basket_id", "leg_no", "n_legs", "request_id", "sendable")
        == expected
    )


def test_sendable_basket_serializes_to_ordered_array_of_legs(spark):
    valid_legs = [
        dict(basket_id=1, qty=qty, order_type="SL", price=9.0, trigger_price=8.0)
        for qty in (3, 1, 2)
    ]
    (basket,) = build_basket_messages(
        make_order_requests(
            spark, *valid_legs, dict(basket_id=2), dict(basket_id=2, qty=0), {}
        )
    ).collect()
    assert (basket.basket_id, basket.n_legs) == (1, 3)
    assert [leg["qty"] for leg in json.loads(basket.message)] == [3, 1, 2]
