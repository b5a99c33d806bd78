"""Batch lookups of options around a price or within a strike range, and the option chain with quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from tickloom.functions.prices import strike_from_atm
from tickloom.market import OPTION_TYPES
from tickloom.operators.bars import INSTRUMENT
from tickloom.operators.expiries import index_options
from tickloom.operators.feed import last_non_null
from tickloom.operators.joins import band_join, lookup_join
from tickloom.operators.masters import (
    OPTION_TERMS,
    broker_options,
    feed_options,
    nfo_contracts,
    vendor_options,
)
from tickloom.operators.skew import spread
from tickloom.operators.strikes import broker_strike_steps, feed_strike_steps
from tickloom.sources.scratch import checkpoint

HAS_MIN_DEVIATION = "coalesce(deviation, 0) >= 1"


def with_atm_strikes(requests: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add the underlying's strike ``step``, the ``atm_strike`` and the ``offset_strike`` ``deviation`` steps from it."""
    strike_steps = (
        broker_strike_steps(contracts)
        .filter("step > 0")
        .selectExpr("symbol AS name", "step")
    )
    return lookup_join(requests, strike_steps, "name").withColumns(
        {
            "atm_strike": strike_from_atm("price", "step"),
            "offset_strike": strike_from_atm(
                "price", "step", expr("coalesce(deviation, 0)")
            ),
        }
    )


def options_around_atm(requests: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the order broker's contracts within ``deviation`` steps of the ATM strike.

    A null ``opt_type`` matches both calls and puts. A null ``expiry`` defaults to the index's nearest option expiry.
    """
    nearest_expiries = (
        index_options(contracts)
        .groupBy(col("symbol").alias("name"))
        .agg(F.min("expiry").alias("nearest"))
    )
    strike_ranges = lookup_join(
        with_atm_strikes(requests.filter(HAS_MIN_DEVIATION), contracts),
        nearest_expiries,
        "name",
    ).selectExpr(
        "request_id",
        "name AS symbol",
        "coalesce(expiry, nearest) AS expiry",
        "opt_type",
        "round(atm_strike - deviation * step, 2) AS strike_low",
        "round(atm_strike + deviation * step, 2) AS strike_high",
    )
    contract_cols = [
        "token",
        "trading_symbol",
        "expiry",
        "strike_price",
        "option_type",
        "lot_size",
    ]
    listed_contracts = (
        nfo_contracts(contracts).select("symbol", *contract_cols).distinct()
    )
    matches = band_join(
        checkpoint(strike_ranges), listed_contracts, ["symbol", "expiry"]
    )
    return matches.filter("opt_type IS NULL OR opt_type = option_type").select(
        "request_id", *contract_cols
    )


def option_ladder(requests: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return a call and a put for each strike offset (``rung``) up to ``deviation`` steps from the ATM strike.

    The feed token is null for options that are not listed.
    """
    valid_requests = requests.filter(
        "price IS NOT NULL AND expiry IS NOT NULL AND deviation >= 0"
    )
    ladder = (
        spread(
            lookup_join(
                valid_requests,
                feed_strike_steps(instruments).filter("step > 0"),
                "name",
                "inner",
            )
        )
        .withColumn("rung", expr("explode(sequence(-deviation, deviation))"))
        .withColumn("strike", strike_from_atm("price", "step", col("rung")))
        .withColumn("opt_type", explode(lit(list(OPTION_TYPES))))
    )
    resolved = lookup_join(ladder, feed_options(instruments), OPTION_TERMS)
    return resolved.select(
        "request_id", "rung", "opt_type", "strike", INSTRUMENT, "tradingsymbol"
    )


def options_in_band(requests: DataFrame, scrips: DataFrame) -> DataFrame:
    """Return the options in ``live_scrips`` that match each request's name, expiry, option type and strike range."""
    join_keys = ["name", "expiry", "opt_type"]
    matches = band_join(
        requests.select("request_id", *join_keys, "strike_low", "strike_high"),
        vendor_options(scrips),
        join_keys,
    )
    return matches.select(
        "request_id",
        "trading_symbol",
        "exchange",
        "instrument",
        "expiry",
        "strike_price",
    )


def strikes_in_band(requests: DataFrame, scrips: DataFrame) -> DataFrame:
    """Return the sorted call strikes that match each request's name and strike range, across all expiries."""
    call_strikes = (
        vendor_options(scrips)
        .filter("opt_type = 'CE'")
        .select("name", "strike_price")
        .distinct()
    )
    matches = band_join(
        requests.select("request_id", "name", "strike_low", "strike_high"),
        call_strikes,
        "name",
    )
    return (
        matches.select("request_id", "strike_price")
        .unionByName(requests.select("request_id"), allowMissingColumns=True)
        .groupBy("request_id")
        .agg(expr("sort_array(collect_list(strike_price)) AS strikes"))
    )


def option_chain(contracts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Pivot calls and puts into one row per listed NFO strike, with their last price and open interest."""
    by_token = quotes.filter("exchange = 'NFO'").groupBy(
        col("token").alias("feed_token")
    )
    latest_quotes = by_token.agg(
        last_non_null("ltp").alias("price"), last_non_null("oi").alias("oi")
    )
    options = broker_options(contracts).withColumn(
        "feed_token", col("token").cast("string")
    )
    quoted_options = options.join(latest_quotes, "feed_token", "left")
    return quoted_options.groupBy("symbol", "expiry", "strike").agg(
        *(
            expr(
                f"max({column}) FILTER (WHERE opt_type = '{opt_type}') AS {side}_{column}"
            )
            for column in ("token", "price", "oi")
            for side, opt_type in zip(("call", "put"), OPTION_TYPES)
        )
    )
