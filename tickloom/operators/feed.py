"""Parse the order broker's JSON market feed into typed quotes, a quote book and as-of prices."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from tickloom.functions import clock, text
from tickloom.functions.columns import alias_columns, translate
from tickloom.functions.payloads import with_json_object
from tickloom.market import UTC_OFFSET
from tickloom.operators.joins import as_of_join, lookup_join
from tickloom.operators.skew import Ordering
from tickloom.sources.scratch import checkpoint, materialize_with_stats

# Maps each message type (key "t") that carries a quote to its route.
ROUTES = {
    "tk": "market_subscribe",
    "tf": "market_tick",
    "dk": "depth_subscribe",
    "df": "depth_tick",
}
CONNECTION_ACK = "ck"

QUOTE_KEY = ("exchange", "token")
BOOK_FIELDS = (
    "symbol_name",
    "feed_time",
    "ltp",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "oi",
)

# Depth message keys for the best bid and ask, and for the quantities at the five levels on each side.
BEST_BID, BEST_ASK = "bp1", "sp1"
BID_QUANTITIES, ASK_QUANTITIES = (
    [f"{side}q{level}" for level in range(1, 6)] for side in "bs"
)


def _parse_exchange_time(epoch_text: Column) -> Column:
    """Parse integer Unix seconds as exchange local time. Return null outside the years 1 to 9999."""
    offset = int(UTC_OFFSET.total_seconds())
    min_day_start, max_day_start = (
        (bound - datetime(1970, 1, 1)).days * clock.DAY
        for bound in (datetime.min, datetime.max)
    )
    seconds = text.whole_number(epoch_text) + offset
    return clock.from_epoch_seconds(
        when(seconds.between(min_day_start, max_day_start + clock.DAY - 1), seconds)
    )


def _identity(value: Column) -> Column:
    return value


# Maps each abbreviated feed key to its output column name and parser.
FIELDS = {
    "ft": ("feed_time", _parse_exchange_time),
    "e": ("exchange", _identity),
    "tk": ("token", _identity),
    "ts": ("symbol_name", _identity),
    "lp": ("ltp", text.decimal_number),
    "pc": ("perc_chg", text.decimal_number),
    "cv": ("abs_chg", text.decimal_number),
    "v": ("volume", text.whole_part),
    "o": ("open", text.decimal_number),
    "h": ("high", text.decimal_number),
    "l": ("low", text.decimal_number),
    "c": ("close", text.decimal_number),
    "ap": ("avg_price", text.decimal_number),
    "uc": ("upper_circuit", text.decimal_number),
    "lc": ("lower_circuit", text.decimal_number),
    "oi": ("oi", text.decimal_number),
    "ltq": ("ltq", text.decimal_number),
    "tbq": ("tbq", text.decimal_number),
    "tsq": ("tsq", text.decimal_number),
}


def route_messages(messages_df: DataFrame) -> DataFrame:
    """Add the parsed payload as ``fields`` (null if malformed) and its ``route`` (null if not a quote)."""
    return with_json_object(messages_df, "payload", "fields").withColumn(
        "route", translate("fields.t", ROUTES)
    )


def parse_quotes(routed_df: DataFrame) -> DataFrame:
    """Parse messages with a route into typed rows. Unparseable fields become null; unknown keys go to ``extra``."""
    parsed_cols = {
        name: parser(expr(f"fields['{key}']")) for key, (name, parser) in FIELDS.items()
    }
    extra = expr(
        f"sort_array(filter(map_entries(fields), entry -> entry.key NOT IN {('t', *FIELDS)})) AS extra"
    )
    return routed_df.filter("route IS NOT NULL").select(
        "msg_seq", "route", *alias_columns(parsed_cols), extra, "received_at"
    )


def rejected_messages(routed_df: DataFrame) -> DataFrame:
    """Return messages that are neither quotes nor connection acknowledgements, with the reason in ``problem``."""
    return routed_df.filter(
        f"route IS NULL AND fields.t IS DISTINCT FROM '{CONNECTION_ACK}'"
    ).selectExpr(
        "msg_seq",
        "received_at",
        "payload",
        "IF(fields IS NULL, 'broken_payload', 'unknown_kind') AS problem",
    )


def decode(messages_df: DataFrame) -> DataFrame:
    """Decode raw messages into typed quotes. Supports batch and streaming input."""
    return parse_quotes(route_messages(messages_df))


def last_non_null(field: str) -> Column:
    """Return an aggregate expression for the field's last non-null value, ordered by ``msg_seq``."""
    return expr(f"max_by({field}, msg_seq) FILTER (WHERE {field} IS NOT NULL)")


def quote_book(quotes_df: DataFrame) -> DataFrame:
    """Merge incremental updates into the latest full quote per contract. Supports batch and streaming input."""
    latest_values = (last_non_null(field).alias(field) for field in BOOK_FIELDS)
    message_stats = expr("count(*) AS n_messages"), expr("max(msg_seq) AS last_seq")
    return (
        quotes_df.dropna(subset=QUOTE_KEY)
        .groupBy(*QUOTE_KEY)
        .agg(*latest_values, *message_stats)
    )


def with_last_quote(
    df: DataFrame,
    quotes_df: DataFrame,
    contract_cols: Sequence[str],
    time_col: str,
    same_day: bool = False,
) -> DataFrame:
    """Add a ``quote`` struct with ``ltp`` and ``received_at`` of the last priced quote at or before ``time_col``.

    ``contract_cols`` names the exchange and token columns of ``df``, both strings. With ``same_day``, only quotes
    from the same date as ``time_col`` match. Lookups are deduplicated, and quotes for contracts or dates that are
    not in ``df`` are filtered out before sorting.
    """
    date_cols = {"_day": clock.date_of(time_col)} if same_day else {}
    join_keys = [*contract_cols, *date_cols]
    lookups_df = df.select(*contract_cols, time_col).dropna().withColumns(date_cols)
    priced_df = quotes_df.filter("ltp IS NOT NULL").select(
        *QUOTE_KEY, "received_at", "msg_seq", "ltp"
    )
    priced_df = priced_df.toDF(*contract_cols, time_col, "msg_seq", "ltp").withColumns(
        date_cols
    )
    prices_df = (
        lookup_join(
            priced_df,
            materialize_with_stats(lookups_df.select(*join_keys).distinct()),
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys, time_col)
        .agg(
            struct(
                last_non_null("ltp").alias("ltp"), col(time_col).alias("received_at")
            ).alias("quote")
        )
    )
    last_quotes_df = as_of_join(
        lookups_df.distinct(),
        prices_df,
        join_keys,
        time_col,
        ["quote"],
        5 * clock.MINUTE,
    )
    return lookup_join(df, last_quotes_df.drop(*date_cols), [*contract_cols, time_col])


def depth_liquidity(messages_df: DataFrame) -> DataFrame:
    """Compute the time-weighted average spread and resting quantities per contract and date from the depth feed.

    Each date starts with an empty order book, and each field is forward-filled from its last parseable value. A book
    state lasts until the contract's next message and is included only if its bid is positive and not above the ask.
    """
    session_keys = [*QUOTE_KEY, "session_date"]
    depth_fields = [BEST_BID, BEST_ASK, *BID_QUANTITIES, *ASK_QUANTITIES]
    depth_df = route_messages(messages_df).filter(
        col("route").isin(ROUTES["dk"], ROUTES["df"])
    )
    key_exprs = dict(
        zip(session_keys, ("fields.e", "fields.tk", clock.date_of("received_at")))
    )
    level_exprs = {key: text.decimal_number(f"fields.{key}") for key in depth_fields}
    updates_df = checkpoint(
        depth_df.select(
            *alias_columns(key_exprs),
            "msg_seq",
            "received_at",
            *alias_columns(level_exprs),
        ).dropna(subset=session_keys)
    )

    # Attach the previous book state to each message, which marks the end of that state's interval.
    previous_cols = {f"old_{name}": name for name in (*depth_fields, "received_at")}
    books_df = Ordering.of(updates_df, session_keys, "msg_seq").with_last_before(
        updates_df, previous_cols
    )
    bid = col(f"old_{BEST_BID}")
    ask = col(f"old_{BEST_ASK}")
    duration = when(
        (bid > 0) & (bid <= ask),
        expr("CAST(received_at - old_received_at AS decimal(11, 6))"),
    )

    def sum_quantities(keys: list[str]) -> Column:
        return sum(coalesce(f"old_{key}", lit(0.0)) for key in keys)

    metrics = {
        "avg_spread": ask - bid,
        "avg_bid_qty": sum_quantities(BID_QUANTITIES),
        "avg_ask_qty": sum_quantities(ASK_QUANTITIES),
    }
    return books_df.groupBy(*session_keys).agg(
        count("*").alias("n_messages"),
        coalesce(F.sum(duration).cast("double"), lit(0.0)).alias("quoted_seconds"),
        *(
            try_divide(F.sum(value * duration), F.sum(duration)).alias(name)
            for name, value in metrics.items()
        ),
    )
