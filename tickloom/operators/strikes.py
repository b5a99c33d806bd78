"""Option strike ladders and strike steps (the interval between adjacent strikes)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    explode,
    expr,
    isnotnull,
    row_number,
    size,
    when,
)

from tickloom.functions.columns import translate
from tickloom.functions.prices import gcd
from tickloom.market import INDEX_STRIKE_STEPS
from tickloom.operators.masters import IS_OPTION, vendor_options
from tickloom.operators.skew import Ordering


def _gcd_strike_steps(strikes: DataFrame, key: str) -> DataFrame:
    """Return ``n_strikes`` and ``step`` per key, where ``step`` is the GCD of up to four middle strikes.

    Only the middle of the ladder is used because far strikes are listed more sparsely. Null strikes are
    ignored, but their key still appears in the output.
    """
    ladders = strikes.groupBy(key).agg(
        expr("sort_array(collect_set(strike)) AS ladder")
    )
    start = "greatest(1, size(ladder) DIV 2 - 1)"
    end = "least(size(ladder) - 1, size(ladder) DIV 2 + 2)"
    middle_strikes = expr(
        f"transform(slice(ladder, {start}, greatest(1, {end} - {start} + 1)), s -> floor(s * 100))"
    )
    step = when(size("ladder") > 0, gcd(middle_strikes) / 100)
    # Filters are not pushed down through a generator, so explode ensures the GCD is evaluated once per ladder.
    return ladders.select(
        key,
        expr("bigint(size(ladder)) AS n_strikes"),
        explode(array(step)).alias("step"),
    )


def broker_strike_steps(contracts: DataFrame) -> DataFrame:
    """Return ``symbol``, ``n_strikes`` and ``step`` for each NFO underlying in the order broker's contracts."""
    nfo_contracts = contracts.filter("exch = 'NFO' AND symbol IS NOT NULL")
    strike_expr = f"IF({IS_OPTION} AND strike_price > 0, strike_price, NULL) AS strike"
    return _gcd_strike_steps(nfo_contracts.selectExpr("symbol", strike_expr), "symbol")


def feed_strike_steps(instruments: DataFrame) -> DataFrame:
    """Return ``name``, ``n_strikes`` and ``step`` for each underlying with NFO options in the feed's instruments."""
    options = instruments.filter(
        "segment = 'NFO-OPT' AND name IS NOT NULL AND strike > 0"
    )
    return _gcd_strike_steps(options.select("name", "strike"), "name")


def vendor_strike_steps(scrips: DataFrame) -> DataFrame:
    """Return ``name``, ``n_strikes`` and ``step``, the smallest gap between NFO call strikes in ``live_scrips``."""
    calls = (
        vendor_options(scrips)
        .filter("exchange = 'NFO' AND opt_type = 'CE'")
        .select("name", "strike_price")
    )
    gaps = Ordering.of(calls, "name", "strike_price").with_previous(
        calls.distinct(), "strike_price", "below"
    )
    return gaps.groupBy("name").agg(
        expr("count(*) AS n_strikes"), expr("min(strike_price - below) AS step")
    )


def with_trading_step(symbols: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add the ``step`` that the strategy uses: fixed for the main indices, otherwise the broker's step if positive."""
    steps = broker_strike_steps(contracts).filter("step > 0").select("symbol", "step")
    return symbols.join(steps, "symbol", "left").withColumn(
        "step", coalesce(translate("symbol", INDEX_STRIKE_STEPS), "step")
    )


def strike_ladders(instruments: DataFrame) -> DataFrame:
    """Return sorted distinct strikes per NFO underlying and expiry, plus a null-expiry rollup across all expiries."""
    options = instruments.filter("segment = 'NFO-OPT' AND name IS NOT NULL")
    ladders = (
        options.selectExpr(
            "name", "explode(array_distinct(array(expiry, NULL))) AS expiry", "strike"
        )
        .groupBy("name", "expiry")
        .agg(expr("sort_array(collect_set(strike)) AS strikes"))
    )
    expiry_index = (
        row_number().over(Window.partitionBy("name").orderBy(asc_nulls_last("expiry")))
        - 1
    )
    return ladders.select(
        "name",
        "expiry",
        when(isnotnull("expiry"), expiry_index).alias("nth"),
        "strikes",
    )
