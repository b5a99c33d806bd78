"""Queries on the contract master tables and lookup requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import contract_lists
from tickloom.operators import (
    chains,
    expiries,
    feed,
    lookups,
    masters,
    strikes,
    volatility,
)
from tickloom.plans import RUN_DATE
from tickloom.sources import csv_files
from tickloom.sources.store import Store
from tickloom.sources.tables import read_table


def _read_requests(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return lookups.filter_by_kind(
        read_table(spark, data_dir, "lookup_requests"), *kinds
    )


def _read_live_scrips(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    return masters.live_scrips(read_table(spark, data_dir, "scrip_master"), run_date)


def contract_master_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, parse and validate the order broker's contracts from per-exchange CSV files."""
    store = Store.scratch(spark)
    csv_files.write_contract_files(
        read_table(spark, data_dir, "contract_master"), store.path("contract_files")
    )
    return contract_lists.refresh_contract_master(store.path("contract_files"), store)


def scrip_master_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the contracts that are still tradable from the vendor's CSV file."""
    store = Store.scratch(spark)
    csv_files.write_scrip_file(
        read_table(spark, data_dir, "scrip_master"), store.path("scrip_file")
    )
    return contract_lists.load_scrip_master(store.path("scrip_file"), store, run_date)


def master_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map feed tokens to order-broker tokens, showing contracts that are missing or duplicated in either source."""
    return masters.build_crosswalk(
        read_table(spark, data_dir, "instruments"),
        read_table(spark, data_dir, "contract_master"),
    )


def lookup_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the first contract matching each request's exchange and symbol."""
    return lookups.by_symbol(
        _read_requests(spark, data_dir, "symbol"),
        read_table(spark, data_dir, "contract_master"),
    )


def lookup_by_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the contract matching each request's exchange and token."""
    return lookups.by_token(
        _read_requests(spark, data_dir, "token"),
        read_table(spark, data_dir, "contract_master"),
    )


def lookup_derivative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contracts matching each future or option request, or an error code if the lookup fails."""
    return lookups.lookup_derivatives(
        _read_requests(spark, data_dir, "derivative"),
        read_table(spark, data_dir, "contract_master"),
    )


def scrip_lookup(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Look up the vendor's trading symbol for stock, future and option requests."""
    requests = _read_requests(spark, data_dir, "symbol", "derivative")
    return lookups.lookup_vendor_symbols(
        requests, _read_live_scrips(spark, data_dir, run_date)
    )


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a mix of stock, future and option requests to feed tokens, flagging unmatched requests."""
    requests = _read_requests(spark, data_dir, "resolve")
    instruments = read_table(spark, data_dir, "instruments")
    return contract_lists.resolve_requests(requests, instruments, Store.scratch(spark))


def expand_option_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request's arrays into all option combinations and look up their feed tokens."""
    return lookups.expand_combinations(
        _read_requests(spark, data_dir, "combo"),
        read_table(spark, data_dir, "instruments"),
    )


def strike_step_gcd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each underlying's strike step as the GCD of the middle strikes in the order broker's ladder."""
    return strikes.broker_strike_steps(read_table(spark, data_dir, "contract_master"))


def strike_step_min(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each underlying's strike step as the minimum gap between the vendor's call strikes."""
    return strikes.vendor_strike_steps(_read_live_scrips(spark, data_dir, run_date))


def strike_ladders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each underlying's sorted strikes, per expiry and across all expiries."""
    return strikes.strike_ladders(read_table(spark, data_dir, "instruments"))


def atm_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the at-the-money (ATM) strike for each request's price, and the strike at the requested step offset."""
    requests_with_strikes = chains.with_atm_strikes(
        _read_requests(spark, data_dir, "atm"),
        read_table(spark, data_dir, "contract_master"),
    )
    return requests_with_strikes.select(
        "request_id", "step", "atm_strike", "offset_strike"
    )


def options_around_atm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order broker's contracts within the requested number of steps of each request's ATM strike."""
    requests = _read_requests(spark, data_dir, "atm")
    contracts = read_table(spark, data_dir, "contract_master")
    return contract_lists.list_options_around_atm(
        requests, contracts, Store.scratch(spark)
    )


def option_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the call and put strike ladder around each request's price, including unlisted strikes."""
    return chains.option_ladder(
        _read_requests(spark, data_dir, "atm"),
        read_table(spark, data_dir, "instruments"),
    )


def options_in_band(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the vendor's calls or puts matching each request's expiry and strike range."""
    return chains.options_in_band(
        _read_requests(spark, data_dir, "band"),
        _read_live_scrips(spark, data_dir, run_date),
    )


def strikes_in_band(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Collect the vendor's distinct call strikes within each request's strike range."""
    return chains.strikes_in_band(
        _read_requests(spark, data_dir, "band"),
        _read_live_scrips(spark, data_dir, run_date),
    )


def option_chain_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot calls and puts into one row per strike, with the last price and open interest from the feed."""
    quotes = feed.decode(read_table(spark, data_dir, "feed_messages"))
    return chains.option_chain(read_table(spark, data_dir, "contract_master"), quotes)


def implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each option quote's implied volatility and delta, using the futures price as of the quote time."""
    table_names = "feed_messages", "contract_master", "instruments", "ticks"
    return volatility.quote_volatilities(
        *(read_table(spark, data_dir, table_name) for table_name in table_names)
    )


def index_expiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each index's option and futures expiries, nearest first."""
    return expiries.index_expiries(read_table(spark, data_dir, "contract_master"))


def month_expiries(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List each index's weekly option expiries, marking the month-end expiries."""
    return expiries.month_expiries(_read_live_scrips(spark, data_dir, run_date))


def commodity_expiries(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank each commodity's futures expiries, nearest first."""
    return expiries.commodity_expiries(_read_live_scrips(spark, data_dir, run_date))


def current_futures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all front-month futures, which are the candidates for a watchlist."""
    futures = expiries.current_futures(read_table(spark, data_dir, "instruments"))
    return futures.select("instrument_token", "tradingsymbol", "name", "expiry")
