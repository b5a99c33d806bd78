"""Expiry calendars derived from the contract masters.

Contracts are reduced to distinct dates first, so each window partition has at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, row_number, trunc, when

from tickloom.market import EXPIRY_REFERENCE_SYMBOL
from tickloom.operators.masters import IS_OPTION, nfo_contracts


def _rank_expiries(df: DataFrame, key: list[str], rank_col: str = "nth") -> DataFrame:
    """Rank each key's distinct expiries, starting at 0 for the nearest."""
    expiries = df.select(*key, "expiry").dropna().distinct()
    return expiries.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key).orderBy("expiry")) - 1
    )


def index_options(contracts: DataFrame) -> DataFrame:
    return nfo_contracts(contracts).filter(
        f"instrument_type = 'OPTIDX' AND {IS_OPTION}"
    )


def index_expiries(contracts: DataFrame) -> DataFrame:
    """Return the ranked expiries of each index's options and futures in the order broker's contract master."""
    index_contracts = nfo_contracts(contracts).filter(
        f"instrument_type = 'FUTIDX' OR instrument_type = 'OPTIDX' AND {IS_OPTION}"
    )
    return _rank_expiries(index_contracts, ["symbol", "instrument_type"])


def commodity_expiries(scrips: DataFrame) -> DataFrame:
    """Return the ranked expiries of each commodity's futures and options on futures in ``live_scrips``."""
    return _rank_expiries(
        scrips.filter("exchange = 'MFO' AND contains(instrument, 'FUT')"), ["name"]
    )


def month_expiries(scrips: DataFrame) -> DataFrame:
    """Return each index's option expiries in ``live_scrips``, with ``month_nth`` set on the last of each month.

    An expiry is monthly only if the next one falls in a later month, so the last listed expiry is never monthly.
    """
    weekly_expiries = _rank_expiries(
        scrips.filter("instrument = 'OPTIDX'"), ["name"], "week_nth"
    )
    expiry_window = Window.partitionBy("name").orderBy("expiry")
    month = trunc("expiry", "month")
    return (
        weekly_expiries.withColumn("monthly", lead(month).over(expiry_window) != month)
        .withColumn(
            "month_nth",
            when(col("monthly"), count_if("monthly").over(expiry_window) - 1).cast(
                "int"
            ),
        )
        .drop("monthly")
    )


def current_expiry(
    instruments: DataFrame, symbol: str = EXPIRY_REFERENCE_SYMBOL
) -> Column:
    """Return the front-month expiry as a scalar subquery: the earliest expiry among a liquid stock's futures."""
    futures = instruments.filter(
        (col("segment") == "NFO-FUT") & col("tradingsymbol").contains(symbol)
    )
    return futures.agg(F.min("expiry")).scalar()


def current_futures(instruments: DataFrame) -> DataFrame:
    """Return the feed's front-month NFO futures."""
    return instruments.filter(
        (col("segment") == "NFO-FUT") & (col("expiry") == current_expiry(instruments))
    )
