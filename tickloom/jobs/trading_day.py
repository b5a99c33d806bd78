"""Jobs that prepare a trading day: subscriptions, historical bars, and bars aggregated from recorded ticks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull

from tickloom.functions.clock import date_of
from tickloom.operators import ticks as tick_operators
from tickloom.sources.schemas import check_schema
from tickloom.sources.scratch import cached, checkpoint
from tickloom.sources.store import Store, Table
from tickloom.sources.tables import Inputs
from tickloom.strategy import universe
from tickloom.strategy.settings import HISTORY_DAYS


def set_up_session(
    watchlist: DataFrame, instruments: DataFrame, store: Store
) -> DataFrame:
    """Write ``subscriptions`` and ``skipped_symbols`` (with the reason in ``status``), and return their union."""
    validated = checkpoint(universe.validate_watchlist(watchlist, instruments))
    subscriptions_table = store.table("subscriptions").replace(
        universe.filter_tradable(validated)
    )
    skipped_table = store.table("skipped_symbols").replace(
        validated.filter("status != 'ready'")
    )
    return subscriptions_table.read().unionByName(skipped_table.read())


def subscriptions(store: Store) -> DataFrame:
    """Read the subscriptions written by ``set_up_session``. Raises an error if that job has not run."""
    return store.spark.read.parquet(store.path("subscriptions"))


def load_history(
    minute_bars: DataFrame,
    subscribed: DataFrame,
    store: Store,
    run_date: date,
    days: int = HISTORY_DAYS,
) -> Table:
    """Upsert the subscribed futures' recent bars into ``history_bars``, and return that table.

    Subscriptions with no bars in this batch are written to ``symbols_without_history``.
    """
    bars = checkpoint(
        universe.get_distinct_history_bars(
            check_schema(minute_bars, "minute_bars"), subscribed, run_date, days
        )
    )
    store.table("symbols_without_history").replace(
        subscribed.join(bars.select("symbol").distinct(), "symbol", "anti")
    )
    return store.table("history_bars", "session_date").upsert(
        bars, key=["symbol", "ts"]
    )


def store_tick_bars(
    ticks: DataFrame, instruments: DataFrame, store: Store
) -> DataFrame:
    """Overwrite the ``tick_bars`` partitions for the ticks' arrival dates; count invalid ticks in ``dropped_ticks``.

    The input must cover complete arrival dates, which may be loaded in any order. Future-dated ticks are merged into
    the bars of their timestamp's date, and saved in ``bars_stamped_ahead`` for reloads of that date. Returns all bars.
    """

    def to_table_schema(bars: DataFrame) -> DataFrame:
        return bars.select(
            *tick_operators.MERGEABLE_COLUMNS, date_of().alias("session_date")
        ).fillna(0, "volume")

    table = store.table("tick_bars", "session_date")
    future_table = store.table("bars_stamped_ahead", "arrival_date")
    with cached(
        tick_operators.aggregate_ticks_by_minute(
            ticks, instruments, by_arrival_date=True
        )
    ) as minute_aggs:
        is_future = expr("session_date > arrival_date")
        has_future_by_date = dict(
            minute_aggs.groupBy("arrival_date").agg(F.max(is_future)).collect()
        )
        arrival_dates = minute_aggs.selectExpr("arrival_date AS session_date")
        is_batch_date = date_of().isin(*has_future_by_date)
        store.table("dropped_ticks", "session_date").replace_partitions(
            tick_operators.dropped_ticks(minute_aggs), arrival_dates
        )

        bars = tick_operators.to_mergeable_bars(minute_aggs.filter(~is_future))
        future_bars = minute_aggs.filter(is_future & isnull("drop_reason"))
        if any(has_future_by_date.values()) or future_table.partitions():
            bars = tick_operators.merge_bars(
                bars,
                future_table.replace_partitions(future_bars, minute_aggs)
                .read()
                .filter(is_batch_date),
            )
        table.replace_partitions(to_table_schema(bars), arrival_dates)
        if any(has_future_by_date.values()):
            other_date_bars = to_table_schema(
                tick_operators.merge_bars(future_bars.filter(~is_batch_date))
            )
            table.merge(
                other_date_bars,
                lambda old, new: to_table_schema(tick_operators.merge_bars(old, new)),
            )
    return tick_operators.finalize_bars(table.read())


def upsert_series(bars: DataFrame, source: str, store: Store) -> Table:
    """Upsert bars into ``minute_series``, updating only the columns of ``source`` ('history' or 'live')."""
    updates = universe.to_source_columns(bars, source).withColumn(
        "session_date", date_of()
    )
    series_table = store.table("minute_series", "session_date")
    return series_table.upsert(
        updates, key=["symbol", "ts"], update=universe.get_source_columns(source)
    )


def merge_series(
    inputs: Inputs, subscribed: DataFrame, store: Store, run_date: date
) -> DataFrame:
    """Upsert the subscribed futures' historical bars, then their live bars, and return the merged series."""
    upsert_series(
        universe.get_distinct_history_bars(inputs["minute_bars"], subscribed, run_date),
        "history",
        store,
    )
    series_table = upsert_series(
        universe.build_subscribed_live_bars(inputs["ticks"], subscribed), "live", store
    )
    return universe.merge_bar_sources(series_table.read())
