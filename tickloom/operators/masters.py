"""Validate the three contract master lists (order broker, feed and vendor) and prepare them for lookups by contract terms."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from tickloom.functions import text
from tickloom.functions.columns import (
    first_matching_label,
    null_safe_isin,
    alias_columns,
)
from tickloom.market import DERIVATIVE_EXCHANGES, OPTION_TYPES
from tickloom.operators.bars import INSTRUMENT
from tickloom.operators.skew import first_row_per_key

CONTRACT_KEY = ("exch", "token")
OPTION_TERMS = ("name", "expiry", "strike", "opt_type")

# In the order broker's list, this option type marks a future.
NOT_AN_OPTION = "XX"
IS_OPTION = f"option_type IS DISTINCT FROM '{NOT_AN_OPTION}'"

# Exchanges in the vendor's list on which the desk does not trade.
UNTRADED_EXCHANGES = ("CDS", "BSE")


def _empty_text_as_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: text.empty_as_null(name)
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def validate_contracts(contracts_df: DataFrame) -> DataFrame:
    """Deduplicate the order broker's contracts, parse ``expiry`` and record the first failed check, if any, in ``problem``."""
    exchange = col("exch")
    is_index = exchange.eqNullSafe("INDICES")
    is_derivative = exchange.isin(*DERIVATIVE_EXCHANGES)
    term_exprs = {
        **{
            name: col(name)
            for name in (
                "trading_symbol",
                "instrument_type",
                "option_type",
                "strike_price",
            )
        },
        "expiry": when(exchange == "CDS", text.day_first_date("expiry_date")).otherwise(
            text.iso_date("expiry_date")
        ),
        "lot_size": col("lot_size"),
    }
    typed_df = _empty_text_as_null(contracts_df.distinct()).select(
        *CONTRACT_KEY,
        "symbol",
        *alias_columns(
            {name: when(~is_index, value) for name, value in term_exprs.items()}
        ),
    )
    error_conditions = {
        "bad_exchange": ~(is_index | length(exchange).eqNullSafe(3)),
        "no_symbol": isnull("symbol"),
        "bad_expiry": is_derivative & isnull("expiry"),
        "bad_terms": is_derivative
        & expr("strike_price IS NULL OR option_type IS NULL"),
        "bad_lot": is_derivative & expr("lot_size IS NULL OR lot_size < 1"),
    }
    return typed_df.withColumn("problem", first_matching_label(error_conditions))


def dated_nfo_contracts(contracts_df: DataFrame) -> DataFrame:
    """Return the order broker's NFO contracts that have a parseable ``expiry``. Duplicates are kept."""
    nfo_df = contracts_df.filter("exch = 'NFO'")
    return nfo_df.withColumn("expiry", text.iso_date("expiry_date")).filter(
        "expiry IS NOT NULL"
    )


def nfo_contracts(contracts_df: DataFrame) -> DataFrame:
    """Return the ``dated_nfo_contracts`` that have an underlying symbol."""
    return dated_nfo_contracts(contracts_df).filter("symbol IS NOT NULL")


def broker_options(contracts_df: DataFrame) -> DataFrame:
    """Deduplicate the order broker's NFO options by symbol, expiry, strike and type, keeping the lowest token."""
    options_df = nfo_contracts(contracts_df).filter(
        col("option_type").isin(*OPTION_TYPES) & isnotnull("strike_price")
    )
    projected_df = options_df.selectExpr(
        "symbol",
        "expiry",
        "strike_price AS strike",
        "option_type AS opt_type",
        "token",
        "trading_symbol",
        "lot_size",
    )
    return first_row_per_key(
        projected_df, ["symbol", "expiry", "strike", "opt_type"], "token"
    )


def feed_options(instruments_df: DataFrame) -> DataFrame:
    """Deduplicate the feed's NFO instruments by ``OPTION_TERMS``, keeping the lowest token."""
    nfo_df = instruments_df.filter("exchange = 'NFO'").withColumnRenamed(
        "instrument_type", "opt_type"
    )
    return first_row_per_key(
        nfo_df.select(*OPTION_TERMS, INSTRUMENT, "tradingsymbol").dropna(),
        OPTION_TERMS,
        INSTRUMENT,
    )


def build_crosswalk(instruments_df: DataFrame, contracts_df: DataFrame) -> DataFrame:
    """Return each broker's lowest token and token count for every set of NFO contract terms listed by either broker."""
    feed_df = instruments_df.filter("exchange = 'NFO'").selectExpr(
        "name", "expiry", "instrument_type AS kind", "strike", INSTRUMENT
    )
    broker_df = nfo_contracts(contracts_df).selectExpr(
        "symbol AS name",
        "expiry",
        f"IF({IS_OPTION}, option_type, 'FUT') AS kind",
        "strike_price AS strike",
        "token",
    )
    group_keys = ["name", "expiry", "kind", "strike"]
    return (
        feed_df.unionByName(broker_df.distinct(), allowMissingColumns=True)
        .withColumn("strike", expr("IF(kind = 'FUT', 0, strike)"))
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            F.min(INSTRUMENT).alias(INSTRUMENT),
            F.min("token").alias("token"),
            count(INSTRUMENT).alias("n_feed"),
            count("token").alias("n_broker"),
        )
    )


def _traded_scrips(scrips_df: DataFrame) -> DataFrame:
    traded_df = _empty_text_as_null(
        scrips_df.filter(~null_safe_isin("exchange", UNTRADED_EXCHANGES))
    )
    return traded_df.withColumn("expiry", text.iso_date("expiry_date"))


def live_scrips(scrips_df: DataFrame, as_of: date) -> DataFrame:
    """Return the vendor's contracts that are tradable on ``as_of``: those with no expiry, or expiring on or after it."""
    live_df = _traded_scrips(scrips_df).filter(
        isnull("expiry_date") | (col("expiry") >= as_of)
    )
    return live_df.select(
        "trading_symbol", "exchange", "instrument", "name", "expiry", "strike_price"
    )


def scrips_with_invalid_expiry(scrips_df: DataFrame) -> DataFrame:
    """Return the vendor's contracts whose expiry is present but not a valid date."""
    return (
        _traded_scrips(scrips_df)
        .filter("expiry_date IS NOT NULL AND expiry IS NULL")
        .drop("expiry")
    )


def vendor_options(scrips_df: DataFrame) -> DataFrame:
    """Return the options in ``live_scrips``, with one row per ``opt_type`` found in the trading symbol.

    The vendor has no option type column, so an option whose name contains 'CE' or 'PE' can appear as both a call and a put.
    """
    options_df = scrips_df.filter(
        "contains(instrument, 'OPT') AND name IS NOT NULL AND strike_price IS NOT NULL"
    )
    exploded_df = options_df.withColumn("opt_type", explode(lit(list(OPTION_TYPES))))
    return exploded_df.filter("contains(trading_symbol, opt_type)")
