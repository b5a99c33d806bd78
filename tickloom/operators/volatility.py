"""Implied volatility and delta of option quotes, using the Black-76 model with a zero interest rate."""

from collections.abc import Iterator
from math import erfc, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, max_by, when

from tickloom.functions import clock
from tickloom.market import OPTION_TYPES, SESSION_CLOSE
from tickloom.operators import feed
from tickloom.operators.bars import INSTRUMENT
from tickloom.operators.joins import as_of_join, lookup_join
from tickloom.operators.masters import dated_nfo_contracts
from tickloom.sources.scratch import materialize_with_stats, written

# A premium this close to the option's lower or upper no-arbitrage bound gives no meaningful implied volatility.
MIN_MARGIN = 0.001
DAYS_PER_YEAR = 365

_MOST_STEPS, _PRECISION = 200, 1e-11


def _normal_cdf(values: np.ndarray) -> np.ndarray:
    """Compute the standard normal CDF, accurate far into the lower tail."""
    return np.fromiter(map(erfc, (values / -sqrt(2)).tolist()), float, len(values)) / 2


def implied_total_volatility(
    time_value: np.ndarray, forward: np.ndarray, strike: np.ndarray
) -> np.ndarray:
    """Solve for the total volatility, ``iv * sqrt(years)``, implied by an option's time value.

    Time value is the same for a call and a put. It is convex in total volatility up to an inflection point and concave
    beyond it, so Newton's method started at that point converges monotonically (Manaster and Koehler, 1982).
    """
    low = np.minimum(forward, strike)
    high = np.maximum(forward, strike)
    log_moneyness = np.log(high) - np.log(low)
    total_vol = np.maximum(np.sqrt(2 * log_moneyness), 1e-12)
    unconverged = np.arange(len(low))
    for _ in range(_MOST_STEPS):
        estimate = total_vol[unconverged]
        d1 = estimate / 2 - log_moneyness[unconverged] / estimate
        model_price = low[unconverged] * _normal_cdf(d1) - high[
            unconverged
        ] * _normal_cdf(d1 - estimate)
        step = (time_value[unconverged] - model_price) / (
            low[unconverged] * np.exp(d1**2 / -2) / sqrt(2 * pi)
        )
        total_vol[unconverged] += step
        if not len(unconverged := unconverged[abs(step) > _PRECISION * estimate]):
            break
    return total_vol


def with_implied_volatility(options: DataFrame) -> DataFrame:
    """Add ``iv`` and ``delta``, computed from ``premium``, ``forward``, ``strike``, ``is_call`` and ``years``.

    Both are null if any input is null, the option has expired, or the premium is not more than ``MIN_MARGIN``
    inside its no-arbitrage bounds.
    """

    @arrow_udf("deviation double, call_delta double")
    def solve(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            is_valid = columns[0].is_valid().to_numpy(zero_copy_only=False)
            time_value, forward, strike = (
                column.filter(is_valid).to_numpy() for column in columns
            )
            results = np.zeros((2, len(is_valid)))
            results[0, is_valid] = total_vol = implied_total_volatility(
                time_value, forward, strike
            )
            results[1, is_valid] = _normal_cdf(
                np.log(forward / strike) / total_vol + total_vol / 2
            )
            yield pa.StructArray.from_arrays(
                list(results), ["deviation", "call_delta"], mask=pa.array(~is_valid)
            )

    time_value = expr(
        "premium - greatest(IF(is_call, forward - strike, strike - forward), 0)"
    )
    within_bounds = (time_value > MIN_MARGIN) & (
        expr("IF(is_call, forward, strike) - premium") > MIN_MARGIN
    )
    solution = solve(
        when(within_bounds & expr("years > 0 AND forward > 0"), time_value),
        "forward",
        "strike",
    )
    greeks = {
        "iv": expr("_solved.deviation / sqrt(years)"),
        "delta": expr("_solved.call_delta - int(NOT is_call)"),
    }
    return options.withColumn("_solved", solution).withColumns(greeks).drop("_solved")


def with_last_tick(df: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add the ``last_price`` of the instrument's latest priced tick as of the row's ``received_at``, on the same date.

    Only ticks for the instruments and dates in ``df`` are sorted, in five-minute buckets per instrument.
    """
    join_key = [INSTRUMENT, "_day"]
    day = clock.date_of("received_at").alias("_day")
    lookup_times = df.select(INSTRUMENT, "received_at", day).dropna().distinct()
    instrument_days = materialize_with_stats(lookup_times.select(*join_key).distinct())
    priced_ticks = lookup_join(
        ticks.filter("last_price > 0").select("*", day),
        instrument_days,
        join_key,
        "left_semi",
    )
    prices = priced_ticks.groupBy(*join_key, "received_at").agg(
        max_by("last_price", "seq").alias("last_price")
    )
    as_of_prices = as_of_join(
        lookup_times, prices, join_key, "received_at", ["last_price"], 5 * clock.MINUTE
    )
    return lookup_join(df, as_of_prices.drop("_day"), [INSTRUMENT, "received_at"])


def quote_volatilities(
    messages: DataFrame, contracts: DataFrame, instruments: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Apply ``with_implied_volatility`` to every priced NFO option quote.

    The forward price is the last tick of the future with the same underlying and expiry.
    """
    futures = instruments.filter("segment = 'NFO-FUT'").groupBy(
        col("name").alias("symbol"), "expiry"
    )
    futures = futures.agg(F.min(INSTRUMENT).alias(INSTRUMENT))
    options = dated_nfo_contracts(contracts).filter(
        col("option_type").isin(*OPTION_TYPES) & expr("strike_price > 0")
    )
    option_terms = lookup_join(
        options.distinct(), futures, ["symbol", "expiry"]
    ).selectExpr(
        "string(token) AS token",
        INSTRUMENT,
        "expiry",
        "strike_price AS strike",
        "option_type = 'CE' AS is_call",
    )
    quotes = feed.decode(messages).filter("exchange = 'NFO' AND ltp > 0")
    quotes = quotes.selectExpr("msg_seq", "received_at", "token", "ltp AS premium")
    enriched = with_last_tick(
        written(lookup_join(quotes, option_terms, "token", "inner"), "quotes"), ticks
    )

    micros_to_expiry = clock.epoch_micros(
        clock.at_time("expiry", SESSION_CLOSE)
    ) - clock.epoch_micros("received_at")
    inputs = {
        "forward": col("last_price"),
        "years": micros_to_expiry
        / (DAYS_PER_YEAR * clock.DAY * clock.MICROS_PER_SECOND),
    }
    iv_quotes = with_implied_volatility(enriched.withColumns(inputs))
    return iv_quotes.select(
        "msg_seq",
        col("token").cast("bigint"),
        "premium",
        "forward",
        "years",
        "iv",
        "delta",
    )
