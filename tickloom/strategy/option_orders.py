"""Generate option orders from the strategy's trade events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tickloom.functions.prices import strike_from_atm
from tickloom.operators.joins import lookup_join
from tickloom.strategy.settings import Settings

ORDER_SCHEMA = """
    symbol string, entry_ts timestamp_ntz, action string, ts timestamp_ntz, reason string, opt_type string,
    expiry date, strike double, token bigint, trading_symbol string, qty bigint"""


def build_option_orders(
    events: DataFrame, subscriptions: DataFrame, options: DataFrame, settings: Settings
) -> DataFrame:
    """Build a BUY order for each entry and a SELL order on the same option for each exit.

    Long trades buy a call above the ATM strike; short trades buy a put below it. ``subscriptions`` must
    include a ``step`` column, and ``options`` is the output of ``masters.broker_options``. Orders for
    unlisted options are kept with null token, trading symbol and quantity.
    """
    is_long = col("side") == "BUY"
    strike_offset = when(is_long, 1).otherwise(-1) * settings.strike_deviation
    order_events = events.filter("event IN ('entry', 'exit')")
    target_options = lookup_join(
        order_events, subscriptions.select("symbol", "lots", "expiry", "step"), "symbol"
    ).withColumns(
        {
            "opt_type": when(is_long, "CE").otherwise("PE"),
            "strike": strike_from_atm("entry_price", "step", strike_offset),
        }
    )
    return lookup_join(
        target_options, options, ["symbol", "expiry", "strike", "opt_type"]
    ).selectExpr(
        "symbol",
        "entry_ts",
        "IF(event = 'entry', 'BUY', 'SELL') AS action",
        "ts",
        "coalesce(reason, 'Entry') AS reason",
        "opt_type",
        "expiry",
        "strike",
        "token",
        "trading_symbol",
        "bigint(lot_size) * lots AS qty",
    )


def to_order_requests(orders: DataFrame, account_id: str) -> DataFrame:
    """Convert ``build_option_orders`` output to an account's market orders for ``order_entry.build_order_messages``.

    ``request_id`` and ``order_tag`` are derived deterministically from the trade, so a sender can deduplicate orders.
    """
    return orders.withColumn("account_id", lit(account_id)).selectExpr(
        "xxhash64(symbol, entry_ts, action) AS request_id",
        "bigint(NULL) AS basket_id",
        "account_id",
        "'NFO' AS exchange",
        "token",
        "trading_symbol",
        "action AS transaction_type",
        "'MKT' AS order_type",
        "'CNC' AS product_type",
        "try_cast(qty AS int) AS qty",
        *(
            f"double(NULL) AS {name}"
            for name in (
                "price",
                "trigger_price",
                "stop_loss",
                "square_off",
                "trailing_sl",
            )
        ),
        "false AS is_amo",
        "false AS is_ioc",
        "concat_ws(' ', symbol, entry_ts, reason) AS order_tag",
    )
