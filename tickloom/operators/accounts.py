"""Parse the order broker's account API responses: positions, funds and profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tickloom.functions import text
from tickloom.functions.payloads import with_json_object, with_json_objects
from tickloom.operators.feed import QUOTE_KEY, with_last_quote
from tickloom.operators.skew import latest
from tickloom.sources.scratch import checkpoint

# Output column name -> JSON key in the broker's position, funds and profile objects.
POSITION_FIELDS = {
    "exchange": "Exchange",
    "token": "Token",
    "symbol": "Symbol",
    "trading_symbol": "Tsym",
    "product": "Pcode",
}
FUNDS_FIELDS = {"segment": "segment", "category": "category", "net": "net"}
UTILIZED_FIELDS = {
    "var_margin": "varmargin",
    "unrealised_m2m": "unrealizedMtomPrsnt",
    "span_margin": "spanmargin",
    "realised_m2m": "realizedMtomPrsnt",
    "premium_present": "premiumPrsnt",
    "pay_out": "payoutamount",
    "multiplier": "multiplier",
    "exposure_margin": "exposuremargin",
    "elm": "elm",
    "debits": "debits",
}
AVAILABLE_FIELDS = {
    "pay_in": "rmsPayInAmnt",
    "notional_cash": "notionalCash",
    "direct_collateral_value": "directcollateralvalue",
    "credits": "credits",
    "collateral_value": "collateralvalue",
    "cashmarginavailable": "cashmarginavailable",
    "adhoc_margin": "adhocMargin",
}
PROFILE_FIELDS = {
    "login_id": "accountId",
    "name": "accountName",
    "phone": "cellAddr",
    "email_address": "emailAddr",
}

_IS_ERROR = "map_contains_key(item, 'stat')"


def _item_field_exprs(fields: dict[str, str]) -> list[str]:
    return [f"item['{key}'] AS {name}" for name, key in fields.items()]


def parse_list_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Parse an endpoint's response bodies into ``items``, which is null unless the body is a JSON array of objects."""
    return with_json_objects(
        responses.filter(col("endpoint") == endpoint), "body", "items"
    )


def rejected_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return the ``parse_list_responses`` rows with null ``items``.

    ``problem`` is 'error' if the broker rejected the request, and 'unreadable' otherwise.
    """
    rejected = with_json_object(
        parsed_responses.filter("items IS NULL"), "body", "item"
    )
    return rejected.withColumn(
        "problem", expr(f"IF({_IS_ERROR}, 'error', 'unreadable')")
    ).drop("items", "item")


def net_positions(parsed_responses: DataFrame) -> DataFrame:
    """Return the positions in each account's latest valid snapshot. Only a quantity of 0 counts as closed."""
    snapshots = parsed_responses.filter("items IS NOT NULL").select(
        "account_id", "response_id", "fetched_at", "items"
    )
    items = latest(snapshots, "account_id", "response_id").selectExpr(
        "*", "posexplode(items) AS (place, item)"
    )
    return items.select(
        "account_id",
        expr("place + 1 AS position_no"),
        "fetched_at",
        *map(expr, _item_field_exprs(POSITION_FIELDS)),
        text.whole_number("item.Netqty").alias("net_qty"),
        text.decimal_number("item.Netavgprc").alias("avg_price"),
    ).withColumn("state", expr("IF(net_qty = 0, 'closed', 'open')"))


def value_positions(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return open positions with their unrealised P&L, marked to the last price as of ``fetched_at``."""
    open_positions = checkpoint(
        positions.filter("state = 'open'").drop(
            "symbol", "trading_symbol", "product", "state"
        )
    )
    return with_last_quote(open_positions, quotes, QUOTE_KEY, "fetched_at").selectExpr(
        "account_id",
        "position_no",
        *QUOTE_KEY,
        "net_qty",
        "avg_price",
        "quote.ltp AS last_price",
        "quote.received_at AS quoted_at",
        "net_qty * (last_price - avg_price) AS unrealised",
    )


def cash_positions(parsed_responses: DataFrame) -> DataFrame:
    """Return one row per funds item, with amounts kept as strings in the ``utilized`` and ``available`` structs."""
    return parsed_responses.selectExpr(
        "*", "posexplode(items) AS (place, item)"
    ).selectExpr(
        "response_id",
        "place + 1 AS item_no",
        "account_id",
        *_item_field_exprs(FUNDS_FIELDS),
        f"struct({', '.join(_item_field_exprs(UTILIZED_FIELDS))}) AS utilized",
        f"struct({', '.join(_item_field_exprs(AVAILABLE_FIELDS))}) AS available",
    )


def parse_profiles(responses: DataFrame) -> DataFrame:
    """Return one row per profile response, with ``exchanges`` parsed from a segment list such as 'nse_cm|mcx_fo|'."""
    status_sql = f"CASE WHEN item IS NULL THEN 'unreadable' WHEN {_IS_ERROR} THEN 'error' ELSE 'success' END"
    codes_sql = "transform(split(item.exchEnabled, '[|]'), segment -> upper(substring_index(segment, '_', 1)))"
    return (
        with_json_object(responses.filter("endpoint = 'profile'"), "body", "item")
        .withColumn("status", expr(status_sql))
        .withColumn("item", expr("IF(status = 'success', item, NULL)"))
        .withColumn("codes", expr(codes_sql))
        .selectExpr(
            "response_id",
            "status",
            *_item_field_exprs(PROFILE_FIELDS),
            "IF(size(codes) > 1, array_remove(codes, ''), codes) AS exchanges",
        )
    )
