"""Generate trades from signals by simulating the position rules over each symbol's sessions.

Each session starts flat, so sessions are independent and hold at most one day of candles. Spark computes
everything that does not depend on the current position; only the stateful simulation runs in Python.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, pmod

from tickloom.functions import clock
from tickloom.market import SESSION_OPEN
from tickloom.operators.groups import map_sorted_groups
from tickloom.operators.series import Series
from tickloom.strategy.settings import DAY_EXIT_TIME, EXPIRY_DAY_ENTRY_CUTOFF
from tickloom.strategy.signals import LOOKBACKS, side_name_sql

# Exit reasons. A long position trails after breaking the upper Bollinger band, a short one after the lower.
STOP_HIT = "SL HIT"
DAY_EXIT_REASON = "Day Exit"
TRAILING_EXITS = {1: "UBB", -1: "LBB"}


class CandleContext(NamedTuple):
    """Inputs to the position rules for one candle. Times are wall-clock seconds since 1970."""

    second: int
    price: float
    close: float
    last_high: float
    last_low: float
    last_close: float
    last_broke_high: bool
    last_broke_low: bool
    signal_side: int
    signal_stop: float


class PositionEvent(NamedTuple):
    """A position change: an 'entry', a trailing stop update ('mark') or an 'exit'."""

    second: int
    event: str
    entry_second: int
    side: int
    stop: float
    entry_price: float
    price: float
    mark: float | None
    reason: str | None


EVENT_SCHEMA = """
    second bigint, event string, entry_second bigint, side bigint, stop double, entry_price double,
    price double, mark double, reason string"""
_EVENT_TYPES = (
    "int64",
    "string",
    "int64",
    "int64",
    "double",
    "double",
    "double",
    "double",
    "string",
)


@dataclass
class Position:
    """One symbol's position: long (``side`` 1), short (-1) or flat (0). Long and short rules are symmetric."""

    side: int = 0
    entry_second: int = 0
    entry_price: float = 0.0
    stop: float = 0.0
    mark: float | None = None

    def follow(self, candles: Iterable[CandleContext]) -> list[PositionEvent]:
        """For each candle, in this order: check for an exit, enter if flat, update the trailing stop (``mark``)."""
        events = []
        for (
            second,
            price,
            close,
            last_high,
            last_low,
            last_close,
            broke_high,
            broke_low,
            signal,
            stop,
        ) in candles:
            if self.side and self.side * (close - self.stop) < 0.0:
                events += self.leave(second, price, STOP_HIT)
            elif self.mark is not None and self.side * (last_close - self.mark) < 0.0:
                events += self.leave(second, price, TRAILING_EXITS[self.side])
            if signal and not self.side:
                self.side, self.entry_second, self.entry_price, self.stop = (
                    signal,
                    second,
                    price,
                    stop,
                )
                events.append(self._event(second, "entry", price))
            if self.side:
                trailing_level = last_low if self.side > 0 else last_high
                if self.mark is None:
                    should_update = broke_high if self.side > 0 else broke_low
                else:
                    should_update = self.side * (trailing_level - self.mark) > 0.0
                if should_update:
                    self.mark = trailing_level
                    events.append(self._event(second, "mark", price))
        return events

    def leave(self, second: int, price: float, reason: str) -> list[PositionEvent]:
        """Close the position, if there is one."""
        events = [self._event(second, "exit", price, reason)] if self.side else []
        self.side, self.mark = 0, None
        return events

    def day_exit_second(self) -> int:
        return (
            self.entry_second
            - self.entry_second % clock.DAY
            + clock.seconds(DAY_EXIT_TIME)
        )

    def _event(
        self, second: int, event: str, price: float, reason: str | None = None
    ) -> PositionEvent:
        return PositionEvent(
            second,
            event,
            self.entry_second,
            self.side,
            self.stop,
            self.entry_price,
            price,
            self.mark,
            reason,
        )


def _decode_setting_flags(
    candles: dict[str, np.ndarray], setting_index: int
) -> list[list]:
    """Decode the last four ``CandleContext`` fields for one setting from the shared bitmasks."""
    bit = 1 << setting_index
    conditions = [candles[f"settings_{lookback}"] & bit > 0 for lookback in LOOKBACKS]
    signal = (
        np.select(conditions, [candles[f"{field}_{n}"] for n in LOOKBACKS])
        for field in ("side", "stop")
    )
    return [
        values.tolist()
        for values in (
            candles["breaks_high"] & bit > 0,
            candles["breaks_low"] & bit > 0,
            *signal,
        )
    ]


def _simulate_sessions(
    table: pa.Table, bounds: list[int], setting_count: int
) -> pa.Table:
    candles = {
        name: table[name].to_numpy() for name in table.column_names if name != "symbol"
    }
    sessions = list(
        pairwise(
            np.union1d(bounds, np.flatnonzero(np.diff(candles["day"])) + 1).tolist()
        )
    )
    shared_columns = {
        name: candles[name].tolist()
        for name in CandleContext._fields
        if name in candles
    }
    events, runs = [], []
    for setting_index in range(setting_count):
        contexts = zip(
            *shared_columns.values(), *_decode_setting_flags(candles, setting_index)
        )
        for start, end in sessions:
            position = Position()
            session_events = position.follow(islice(contexts, end - start))
            session_events += position.leave(
                position.day_exit_second(),
                shared_columns["price"][end - 1],
                DAY_EXIT_REASON,
            )
            events += session_events
            runs.append((start, setting_index, len(session_events)))
    starts, setting_indices, event_counts = np.array(runs).T
    fields = map(
        pa.array, zip(*events) if events else [[]] * len(_EVENT_TYPES), _EVENT_TYPES
    )
    columns = [
        table["symbol"].take(starts.repeat(event_counts)),
        setting_indices.repeat(event_counts),
        *fields,
    ]
    return pa.table(columns, names=["symbol", "setting", *PositionEvent._fields])


def format_events(events: DataFrame) -> DataFrame:
    """Convert ``PositionEvent`` times to timestamps (``ts``, ``entry_ts``) and the side to 'BUY' or 'SELL'."""
    timestamps = {
        "ts": clock.from_epoch_seconds("second"),
        "entry_ts": clock.from_epoch_seconds("entry_second"),
    }
    return events.withColumns({**timestamps, "side": expr(side_name_sql("side"))}).drop(
        "second", "entry_second"
    )


def trade_events(
    signal_series: Series, subscriptions: DataFrame, setting_count: int = 1
) -> DataFrame:
    """Return all entries, trailing stop updates and exits per ``setting`` for a ``build_signal_series`` result."""
    expiry = subscriptions.agg(F.min("expiry")).scalar()
    time_of_day = pmod("second", lit(clock.DAY))
    is_entry_blocked = clock.date_of().eqNullSafe(expiry) & (
        time_of_day >= clock.seconds(EXPIRY_DAY_ENTRY_CUTOFF)
    )
    candles = (
        signal_series.rows.withColumn("second", clock.epoch_seconds("ts"))
        .withColumn("barred", is_entry_blocked)
        .filter(
            time_of_day.between(
                clock.seconds(SESSION_OPEN), clock.seconds(DAY_EXIT_TIME) - 1
            )
            & isnotnull("previous")
        )
        .selectExpr(
            "symbol",
            "ts",
            "unix_date(date(ts)) AS day",
            "second",
            "close AS price",
            "ha_close AS close",
            *(
                f"previous.{price} AS last_{price}"
                for price in ("high", "low", "close")
            ),
            "previous.breaks_high",
            "previous.breaks_low",
            *(
                f"turn_{n}.{field} AS {field}_{n}"
                for n in LOOKBACKS
                for field in ("side", "stop")
            ),
            *(
                f"IF(turn_{n} IS NULL OR barred, 0, turn_{n}.settings) AS settings_{n}"
                for n in LOOKBACKS
            ),
        )
    )
    # An unsplit series is small enough to keep its existing partitioning and sort order.
    group_keys = ["symbol", "day"] if signal_series.is_split else ["symbol"]
    simulate = partial(_simulate_sessions, setting_count=setting_count)
    schema = f"symbol string, setting bigint, {EVENT_SCHEMA}"
    return format_events(map_sorted_groups(candles, group_keys, "ts", simulate, schema))


def select_event_log_columns(events: DataFrame) -> DataFrame:
    """Select the columns of the audit log."""
    return events.select(
        "symbol", "entry_ts", "ts", "event", "side", "stop", "mark", "reason"
    )


def trades(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per trade. Prices are the future's closes; ``mark`` is the final trailing stop level."""
    entry_columns = ("entry_ts", "side", "stop", "entry_price")
    exit_columns = ("ts AS exit_ts", "price AS exit_price", "reason", "mark")
    return events.filter("event = 'exit'").selectExpr(
        "symbol", *keep, *entry_columns, *exit_columns
    )
