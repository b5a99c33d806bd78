"""The trading universe: the day's futures and their minute series, built from historical and live bars."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from tickloom.functions import clock, text
from tickloom.market import SESSION_CLOSE, SESSION_OPEN
from tickloom.operators.bars import INSTRUMENT, PRICES, complete
from tickloom.operators.expiries import current_expiry
from tickloom.operators.joins import lookup_join
from tickloom.operators.skew import first_row_per_key, latest
from tickloom.operators.ticks import is_after_open, tick_bars
from tickloom.strategy.settings import HISTORY_DAYS

BAR_SOURCES = ("history", "live")


def validate_watchlist(watchlist: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each symbol's last watchlist entry with its lots, current future and validation ``status``."""
    latest_entries = latest(watchlist.filter("symbol != ''"), "symbol", "line_no")
    symbols = latest_entries.withColumns(
        {"lots": text.small_count("lots"), "expiry": current_expiry(instruments)}
    )
    all_futures = instruments.filter("segment = 'NFO-FUT'").withColumnRenamed(
        "name", "symbol"
    )
    futures = first_row_per_key(
        all_futures.select("symbol", "expiry", INSTRUMENT, "tradingsymbol"),
        ["symbol", "expiry"],
        INSTRUMENT,
    )
    return symbols.join(futures, ["symbol", "expiry"], "left").selectExpr(
        "symbol",
        "lots",
        "expiry",
        INSTRUMENT,
        "tradingsymbol",
        f"CASE WHEN {INSTRUMENT} IS NULL THEN 'no_future' WHEN lots > 0 THEN 'ready' ELSE 'bad_lots' END AS status",
    )


def filter_tradable(validated_watchlist: DataFrame) -> DataFrame:
    """Return the subscriptions: the validated symbols that can be traded."""
    return validated_watchlist.filter("status = 'ready'")


def filter_subscribed_history(
    minute_bars: DataFrame,
    subscriptions: DataFrame,
    run_date: date,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return subscribed bars from the open ``days`` before ``run_date`` to its last minute, including duplicates."""
    start = datetime.combine(run_date - timedelta(days), SESSION_OPEN)
    end = datetime.combine(run_date, SESSION_CLOSE) - timedelta(minutes=1)
    recent_bars = minute_bars.filter(
        col("ts").between(
            clock.timestamp_ntz_literal(start), clock.timestamp_ntz_literal(end)
        )
    )
    return lookup_join(
        recent_bars, subscriptions.select(INSTRUMENT, "symbol"), INSTRUMENT, "inner"
    )


def get_distinct_history_bars(
    minute_bars: DataFrame,
    subscriptions: DataFrame,
    run_date: date,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Deduplicate the bars from ``filter_subscribed_history`` and add their ``session_date``."""
    bars = filter_subscribed_history(
        minute_bars, subscriptions, run_date, days
    ).dropDuplicates(["symbol", "ts"])
    return bars.select(
        "symbol",
        "ts",
        clock.date_of().alias("session_date"),
        INSTRUMENT,
        *PRICES,
        "volume",
    )


def build_subscribed_live_bars(ticks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Aggregate the subscribed futures' ticks into bars keyed by ``symbol``. Other ticks are filtered out first."""
    subscribed = subscriptions.selectExpr(INSTRUMENT, "symbol AS tradingsymbol")
    valid_ticks = lookup_join(
        ticks.filter(isnotnull("last_price") & is_after_open()),
        subscribed,
        INSTRUMENT,
        "left_semi",
    )
    return tick_bars(valid_ticks, subscribed).withColumnRenamed(
        "tradingsymbol", "symbol"
    )


def get_source_columns(source: str) -> list[str]:
    return [f"{source}_{name}" for name in (*PRICES, "volume")]


def to_source_columns(bars: DataFrame, source: str) -> DataFrame:
    """Map bar values to the 'history' or 'live' columns. A source is present if its volume is not null.

    Each source has its own columns, so it can be overwritten repeatedly without double-counting volume.
    """
    values = (*PRICES, "coalesce(volume, 0)")
    columns = (
        f"IF({bar_source == source}, {value}, NULL) AS {name}"
        for bar_source in BAR_SOURCES
        for name, value in zip(get_source_columns(bar_source), values)
    )
    return bars.selectExpr("symbol", "ts", *columns)


def pivot_bar_sources(source_bars: DataFrame) -> DataFrame:
    """Combine single-source rows into one row per symbol and minute. Duplicates count once."""
    columns = (
        expr(f"max({name}) AS {name}")
        for source in BAR_SOURCES
        for name in get_source_columns(source)
    )
    return source_bars.groupBy("symbol", "ts").agg(*columns)


def merge_bar_sources(pivoted_bars: DataFrame) -> DataFrame:
    """Merge the sources, preferring history's open and live's close and summing volumes. Drop incomplete bars."""
    return complete(
        pivoted_bars.selectExpr(
            "symbol",
            "ts",
            "IF(live_volume IS NULL, 'history', IF(history_volume IS NULL, 'live', 'both')) AS source",
            "coalesce(history_open, live_open) AS open",
            "greatest(history_high, live_high) AS high",
            "least(history_low, live_low) AS low",
            "coalesce(live_close, history_close) AS close",
            "coalesce(history_volume, 0) + coalesce(live_volume, 0) AS volume",
        )
    )


def minute_series(
    ticks: DataFrame,
    minute_bars: DataFrame,
    subscriptions: DataFrame,
    run_date: date,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Combine each subscribed symbol's recent history and live bars into one series."""
    history = to_source_columns(
        filter_subscribed_history(minute_bars, subscriptions, run_date, days), "history"
    )
    return merge_bar_sources(
        pivot_bar_sources(
            history.unionByName(
                to_source_columns(
                    build_subscribed_live_bars(ticks, subscriptions), "live"
                )
            )
        )
    )
