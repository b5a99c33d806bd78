"""Input table schemas and schema validation for job inputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SCHEMAS = {
    # From the feed broker.
    "ticks": """
        seq bigint, received_at timestamp_ntz, instrument_token bigint, exchange_timestamp timestamp_ntz,
        last_price double, volume bigint""",
    "minute_bars": """
        instrument_token bigint, ts timestamp_ntz, open double, high double, low double, close double,
        volume bigint""",
    "instruments": """
        instrument_token bigint, exchange string, segment string, tradingsymbol string, name string,
        instrument_type string, expiry date, strike double""",
    # From the order broker.
    "feed_messages": "msg_seq bigint, received_at timestamp_ntz, payload string",
    "contract_master": """
        token bigint, exch string, symbol string, trading_symbol string, instrument_type string,
        option_type string, strike_price double, expiry_date string, lot_size int""",
    "order_book": """
        row_id bigint, polled_at timestamp_ntz, nstordno string, user_id string, exchange string, sym string,
        trsym string, trantype string, pcode string, validity string, status string, qty string,
        fillshares string, dscqty string, prc string, trgprc string, avgprc string, orderentrytime string,
        exchordid string, requestid string, rejreason string, remarks string""",
    "account_responses": """
        response_id bigint, fetched_at timestamp_ntz, account_id string, endpoint string, body string""",
    # From the data vendor.
    "raw_candles": """
        row_id bigint, exchange string, symbol string, resolution string, date_time string, open string,
        high string, low string, close string, volume string""",
    "scrip_master": """
        trading_symbol string, exchange string, instrument string, name string, expiry_date string,
        strike_price double""",
    # From the trading desk.
    "watchlist": "line_no bigint, symbol string, lots string",
    "lookup_requests": """
        request_id bigint, kind string, exchange string, name string, token bigint, expiry date,
        strike double, opt_type string, is_fut boolean, price double, deviation int, strike_low double,
        strike_high double, combo struct<names: array<string>, expiries: array<date>, strikes: array<double>>,
        order_no string""",
    "order_requests": """
        request_id bigint, basket_id bigint, account_id string, exchange string, token bigint,
        trading_symbol string, transaction_type string, order_type string, product_type string, qty int,
        price double, trigger_price double, stop_loss double, square_off double, trailing_sl double,
        is_amo boolean, is_ioc boolean, order_tag string""",
}


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise ``SchemaError`` if any required column is missing. Matching is case-insensitive."""
    actual_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name.lower() not in actual_cols]
    if missing_cols:
        raise SchemaError(f"missing columns: {', '.join(missing_cols)}")


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Return ``df``, raising ``SchemaError`` if a column declared for ``table`` is missing or has the wrong type."""
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[table])
    }
    errors = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df
