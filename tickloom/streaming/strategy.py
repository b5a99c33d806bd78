"""Run the band-reversal strategy on the live tick stream.

Each symbol has a trader in Spark's state store, fed with pre-aggregated ticks (``slices``). A batch job converts
history to candles, and only the most recent ones are loaded into state, through a separate control stream. Event time
is the feed clock, ``received_at``; event-time timeouts advance it for idle symbols.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple
from datetime import date
from functools import partial
from math import inf

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickloom.functions.clock import date_of, epoch_seconds, from_epoch_seconds
from tickloom.functions.columns import first_matching_label
from tickloom.operators.bars import INSTRUMENT, PRICES, complete, get_latest_rows
from tickloom.operators.indicators import heikin_ashi
from tickloom.operators.joins import lookup_join
from tickloom.operators.masters import broker_options
from tickloom.operators.series import with_indicators
from tickloom.operators.strikes import with_trading_step
from tickloom.operators.ticks import is_late, tick_drop_conditions
from tickloom.sources.filesystem import FileSystem
from tickloom.sources.store import Store
from tickloom.sources.tables import Inputs
from tickloom.strategy import universe
from tickloom.strategy.option_orders import ORDER_SCHEMA, build_option_orders
from tickloom.strategy.positions import EVENT_SCHEMA, PositionEvent, format_events
from tickloom.strategy.settings import MAX_CONFIRMATION_BARS, Settings
from tickloom.strategy.signals import side_name_sql
from tickloom.streaming import slices
from tickloom.streaming.intrabar import IntrabarTrader
from tickloom.streaming.job import Stage, StreamJob, read_state
from tickloom.streaming.trader import STATE_FIELDS, BarCloseTrader, Slice

_EVENT_LOG_SCHEMA = """
    symbol string, entry_ts timestamp_ntz, ts timestamp_ntz, event string, side string, stop double, mark double,
    reason string, entry_price double, price double"""
_STATE_SCHEMA = ", ".join(map(" ".join, STATE_FIELDS.items()))

# A Python worker buffers every instrument's events and updated state until the output fills an Arrow batch, which
# never happens for instruments without events. This padding flushes a 10,000-row batch every 500 instruments.
_PADDING_EVENTS = pd.DataFrame(
    [PositionEvent(0, "padding", 0, 0, 0.0, 0.0, 0.0, 0.0, "")] * 20
).assign(symbol="")


def _trade_instrument(
    _: tuple,
    frames: Iterator[pd.DataFrame],
    state: GroupState,
    new_trader: Callable[..., BarCloseTrader],
) -> Iterator[pd.DataFrame]:
    """Feed one subscribed instrument's slices to its trader and yield one row per event, plus padding rows."""
    trader = new_trader(dict(zip(STATE_FIELDS, state.get)) if state.exists else {})
    candles = []
    now = feed_clock = (state.getCurrentWatermarkMs() + 1) // 1000
    for frame in () if state.hasTimedOut else frames:
        arrays = {name: column.to_numpy() for name, column in frame.items()}
        trader.symbol, trader.expiry_day = arrays["symbol"][0], int(
            arrays["expiry_day"][0]
        )
        is_market, is_candle = (
            arrays["kind"] == slices.MARKET,
            arrays["kind"] == slices.CANDLE,
        )
        trader.receive(Slice(*(arrays[name][is_market] for name in Slice._fields)))
        candles += Slice(*(arrays[name][is_candle] for name in Slice._fields)).each()
        now = (
            inf
            if slices.END in arrays["kind"]
            else max(now, arrays["clock"].max().item())
        )
    trader.warm_up(candles)
    events = trader.advance(now)

    if (timeout_at := trader.next_due() or trader.retirement()) <= feed_clock:
        state.remove()
    else:
        state.update(tuple(map(trader.save().get, STATE_FIELDS)))
        # The watermark lags the feed clock by 1 ms and must exceed the timeout timestamp for it to fire.
        state.setTimeoutTimestamp(timeout_at * 1000 - 2)
    if events:
        yield pd.DataFrame(events).astype({"mark": float}).assign(symbol=trader.symbol)
    yield _PADDING_EVENTS


class LiveStrategy(StreamJob):
    """Trades on completed minute bars from ``run_date`` onward, exactly matching a backtest that excludes late ticks.

    One query writes entries, marks and exits to ``<name>_events``, and a second converts them to ``<name>_orders``.
    Both tables are partitioned by date and use Spark's commit log. A third query counts late, unknown and otherwise
    invalid ticks in ``<name>_dropped_ticks``. Batches must arrive in ``seq`` order; if that is not guaranteed, wrap
    the job in ``ReorderedJob``. Ticks from ``ticks_from`` up to the run date are used only for warm-up; earlier ones
    are dropped as ``before_start``.

    The watchlist, contract lists and history are snapshotted once per run date, when its first job is created. A
    resumed job reuses that snapshot and the same settings, so it sells exactly what was bought before the restart.
    """

    name, source = "live_strategy", "ticks"
    trader = BarCloseTrader

    def __init__(
        self,
        store: Store,
        inputs: Inputs,
        run_date: date,
        settings: Settings = Settings(),
        ticks_from: date | None = None,
    ):
        super().__init__(store)
        self.run_date = run_date
        self.settings = settings
        self.ticks_from = min(run_date, ticks_from or run_date)
        self._known_tokens = inputs["instruments"].selectExpr(
            INSTRUMENT, "true AS known"
        )

        session_dir = f"streams/{self.name}/{run_date}"
        fs = FileSystem(store.spark, store.root)
        subscriptions = store.table(f"{session_dir}/subscriptions")
        options = store.table(f"{session_dir}/options")
        settings_key = "_".join(f"{value:g}" for value in astuple(settings))
        if not (saved_keys := fs.children(store.path(f"{session_dir}/settings"))):
            contracts = inputs["contract_master"]
            tradable = universe.filter_tradable(
                universe.validate_watchlist(inputs["watchlist"], inputs["instruments"])
            )
            subscribed = subscriptions.replace(
                with_trading_step(tradable, contracts)
            ).read()
            chain_keys = subscribed.selectExpr(
                "symbol", "string(expiry) AS expiry_date"
            )
            options.replace(
                broker_options(
                    lookup_join(contracts, chain_keys, chain_keys.columns, "left_semi")
                )
            )
            self._send_history(inputs["minute_bars"], subscribed)
            fs.make_folder(store.path(f"{session_dir}/settings/{settings_key}"))
        elif saved_keys != [settings_key]:
            raise ValueError(
                f"{run_date} was begun with the settings {saved_keys[0]}, not {settings_key}"
            )
        self.subscriptions = subscriptions.read()
        self.options = options.read()

    def _send_history(self, minute_bars: DataFrame, subscribed: DataFrame) -> None:
        """Publish the latest finalized candles, and the bars that ticks may still update, to the control stream."""
        history = universe.filter_subscribed_history(
            minute_bars, subscribed, self.run_date
        )
        is_final = date_of() < self.ticks_from
        candles = with_indicators(
            complete(history.where(is_final)), heikin_ashi(), keep=()
        )
        latest_candles = get_latest_rows(
            candles, self.settings.band_period + MAX_CONFIRMATION_BARS
        ).toDF(INSTRUMENT, "ts", *PRICES)
        open_slices = slices.from_bars(
            history.where(~is_final).distinct(), slices.MARKET, self.trader.patience
        )
        self.send_notice(
            slices.from_bars(latest_candles, slices.CANDLE).unionByName(open_slices),
            f"history-{self.run_date}",
        )

    def _send_end(self) -> None:
        """Publish end-of-input markers so that the next batch finalizes every bar and closes all positions."""
        placeholder_cols = "CAST(expiry AS timestamp_ntz) AS ts", *(
            f"0D AS {price}" for price in PRICES
        )
        self.send_notice(
            slices.from_bars(
                self.subscriptions.selectExpr(INSTRUMENT, *placeholder_cols), slices.END
            )
        )

    def stages(self, stream: DataFrame, is_last: bool) -> Iterator[Stage]:
        if is_last:
            self._send_end()
        subscribed = self.subscriptions.selectExpr(
            INSTRUMENT, "symbol", "unix_date(expiry) AS expiry_day"
        )
        drop_conditions = {
            "unwatched": isnull("symbol"),
            "late": is_late(),
            **tick_drop_conditions(),
        }
        drop_conditions["before_start"] = (
            date_of("exchange_timestamp") < self.ticks_from
        )
        ticks = stream.join(subscribed, INSTRUMENT, "left").withColumn(
            "drop_reason", first_matching_label(drop_conditions)
        )
        events = self._trade(ticks.where("drop_reason IS NULL"), stream, subscribed)
        yield [
            self.to_log(
                events.withColumn("session_date", date_of("entry_ts")),
                f"{self.name}_events",
            ),
            self.to_batches(
                ticks.select(INSTRUMENT, "drop_reason").dropna(),
                self._count_dropped,
                "dropped",
            ),
        ]
        events = self.follow_log(f"{self.name}_events", _EVENT_LOG_SCHEMA)
        orders = build_option_orders(
            events, self.subscriptions, self.options, self.settings
        )
        yield [
            self.to_log(
                orders.withColumn("session_date", date_of("entry_ts")),
                f"{self.name}_orders",
                "orders",
            )
        ]

    def _trade(
        self, valid_ticks: DataFrame, stream: DataFrame, subscribed: DataFrame
    ) -> DataFrame:
        new_trader = partial(
            self.trader, self.settings, (self.run_date - date(1970, 1, 1)).days
        )
        return format_events(
            slices.from_ticks(valid_ticks, self.trader.tick_due)
            .unionByName(self.notices(slices.SCHEMA))
            .join(subscribed, INSTRUMENT)
            .unionByName(
                stream.select(epoch_seconds("received_at").alias("clock")),
                allowMissingColumns=True,
            )
            .withColumn("feed_time", expr("timestamp_seconds(nullif(clock, 0))"))
            .withWatermark("feed_time", "1 millisecond")
            # Every tick must advance the watermark. Referencing feed_time prevents predicate pushdown past it.
            .where("symbol IS NOT NULL OR feed_time IS NULL AND kind IS NOT NULL")
            .groupBy(INSTRUMENT)
            .applyInPandasWithState(
                partial(_trade_instrument, new_trader=new_trader),
                outputStructType=f"symbol string, {EVENT_SCHEMA}",
                stateStructType=_STATE_SCHEMA,
                outputMode="append",
                timeoutConf=GroupStateTimeout.EventTimeTimeout,
            )
            .where("event != 'padding'")
        )

    def _count_dropped(self, batch: DataFrame, batch_id: int) -> None:
        drop_counts = (
            batch.groupBy(*batch.columns)
            .count()
            .join(self._known_tokens, INSTRUMENT, "left")
        )
        by_reason = drop_counts.groupBy(
            expr("IF(known, drop_reason, 'unknown_token') AS reason")
        )
        self.append(
            f"{self.name}_dropped_ticks",
            by_reason.agg(F.sum("count").alias("n_ticks")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.store.table(f"{self.name}_orders").read(ORDER_SCHEMA)


class IntrabarStrategy(LiveStrategy):
    """Applies the same rules to the in-progress bar, so entries and stops fire within a second or two of their tick.

    Order timestamps are whole seconds on the feed clock. Each symbol has at most one entry per second.
    """

    name = "intrabar_strategy"
    trader = IntrabarTrader


def read_open_positions(store: Store, job_name: str = LiveStrategy.name) -> DataFrame:
    """Read a live job's open positions from the state store, as of its last committed batch. The job may be running.

    ``last_price`` is the close of the last evaluated bar, and ``points`` is the unrealized P&L at that price.
    """
    if (state := read_state(store, job_name)) is None:
        schema = f"key struct<{INSTRUMENT}: bigint>, value struct<groupState: struct<{_STATE_SCHEMA}>>"
        state = store.spark.createDataFrame([], schema)
    latest_open_bar_sql = "try_element_at(array_sort(open_bars, (a, b) -> int(sign(a.minute - b.minute))), -1)"
    traders = state.select(f"key.{INSTRUMENT}", "value.groupState.*").where(
        "position.side != 0"
    )
    return traders.withColumn(
        "last_price", expr(f"coalesce({latest_open_bar_sql}, bar).close")
    ).select(
        "symbol",
        INSTRUMENT,
        expr(side_name_sql("position.side")).alias("side"),
        from_epoch_seconds("position.entry_second").alias("entry_ts"),
        *("position.entry_price", "position.stop", "position.mark", "last_price"),
        expr("position.side * (last_price - position.entry_price) AS points"),
    )
