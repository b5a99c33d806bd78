"""Per-symbol state of the live strategy: open bars, recent candles and the current position.

This is the incremental equivalent of ``strategy.signals``. Times are wall-clock seconds since 1970.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple
from math import dist, isnan, nan, sqrt
from typing import NamedTuple

from tickloom.functions.clock import DAY, MINUTE, seconds
from tickloom.functions.prices import PRICE_TOLERANCE, floor_to_tick_scalar
from tickloom.market import SESSION_OPEN
from tickloom.operators.ticks import MAX_TICK_DELAY
from tickloom.strategy.positions import (
    DAY_EXIT_REASON,
    PositionEvent,
    CandleContext,
    Position,
)
from tickloom.strategy.settings import (
    MAX_CONFIRMATION_BARS,
    DAY_EXIT_TIME,
    EXPIRY_DAY_ENTRY_CUTOFF,
    Settings,
)

_OPEN, _DAY_EXIT, _LAST_EXPIRY_ENTRY = map(
    seconds, (SESSION_OPEN, DAY_EXIT_TIME, EXPIRY_DAY_ENTRY_CUTOFF)
)

# Evict an expired futures contract's state after this many full days without ticks (longer than a long weekend).
STATE_TTL_DAYS = 5

_OHLC_SCHEMA = "open double, high double, low double, close double"
_SLICE_TYPE = f"struct<due bigint, minute bigint, first_seq bigint, last_seq bigint, {_OHLC_SCHEMA}>"

# Persisted trader fields and their types in Spark's state store.
STATE_FIELDS = {
    "symbol": "string",
    "expiry_day": "int",
    "position": "struct<side int, entry_second bigint, entry_price double, stop double, mark double>",
    "bar": _SLICE_TYPE,
    "closes": "array<double>",
    "candles": f"array<struct<{_OHLC_SCHEMA}, broke_high boolean, broke_low boolean>>",
    "waiting": f"array<{_SLICE_TYPE}>",
    "open_bars": f"array<{_SLICE_TYPE}>",
}


class Slice(NamedTuple):
    """A partial OHLC aggregate for one ``minute``, final once feed time reaches ``due``.

    A batch of slices is passed in columnar form, as a single ``Slice`` whose fields are arrays.
    """

    due: int
    minute: int
    first_seq: int
    last_seq: int
    open: float
    high: float
    low: float
    close: float

    def each(self) -> Iterator["Slice"]:
        """Iterate over the individual slices of a columnar batch."""
        return map(Slice, *(values.tolist() for values in self))

    def merged(self, other: "Slice") -> "Slice":
        """Merge two slices. Where one has a missing price (NaN), use the other's."""
        first = min(
            self,
            other,
            key=lambda bar_slice: (isnan(bar_slice.open), bar_slice.first_seq),
        )
        last = max(
            self,
            other,
            key=lambda bar_slice: (not isnan(bar_slice.close), bar_slice.last_seq),
        )
        high = other.high if isnan(self.high) else max(self.high, other.high)
        low = other.low if isnan(self.low) else min(self.low, other.low)
        due = max(self.due, other.due)
        return Slice(
            due,
            self.minute,
            first.first_seq,
            last.last_seq,
            first.open,
            high,
            low,
            last.close,
        )

    def is_complete(self) -> bool:
        return not isnan(self.open + self.high + self.low + self.close)

    def candle_close(self) -> float:
        return floor_to_tick_scalar((self.open + self.high + self.low + self.close) / 4)


class Candle(NamedTuple):
    """A completed Heikin-Ashi candle with its Bollinger Band breakout flags."""

    open: float
    high: float
    low: float
    close: float
    broke_high: bool
    broke_low: bool


class BarCloseTrader:
    """Evaluates the strategy once per one-minute bar, after the allowed lateness for its ticks has elapsed."""

    # Allowed lateness in seconds after a minute ends, and a tick's due time as SQL over its minute and arrival time.
    patience = MAX_TICK_DELAY
    tick_due = f"minute + {MINUTE + MAX_TICK_DELAY}"

    def __init__(self, settings: Settings, first_day: int, state: dict):
        self.settings = settings
        self.first_day = first_day
        self.symbol = state.get("symbol")
        self.expiry_day = state.get("expiry_day")
        self.waiting = {
            bar_slice[:2]: bar_slice
            for bar_slice in map(Slice._make, state.get("waiting", []))
        }
        self.bar = Slice(*state["bar"]) if state.get("bar") else None
        self.closes = state.get("closes", [])
        self.candles = list(map(Candle._make, state.get("candles", [])))
        self.position = Position(*state.get("position", []))

    def save(self) -> dict:
        """Serialize the state to plain values."""
        fields = {
            name: getattr(self, name)
            for name in ("symbol", "expiry_day", "bar", "closes", "candles")
        }
        return {
            **fields,
            "waiting": list(self.waiting.values()),
            "position": astuple(self.position),
        }

    def warm_up(self, candles: Iterable[Slice]) -> None:
        """Seed the state with completed Heikin-Ashi candles from before the first tick."""
        for candle in sorted(candles):
            if self.bar is None or candle.minute > self.bar.minute:
                self._remember(candle.open, candle.high, candle.low, candle.close)
                self.bar = candle._replace(open=nan, high=nan, low=nan, close=nan)

    def receive(self, batch: Slice) -> None:
        for bar_slice in batch.each():
            buffered = self.waiting.get((bar_slice.due, bar_slice.minute))
            self.waiting[bar_slice.due, bar_slice.minute] = (
                buffered.merged(bar_slice) if buffered else bar_slice
            )

    def advance(self, feed_time: float) -> list[PositionEvent]:
        """Process the buffered slices and any end-of-day exit due by ``feed_time``, and return the position events."""
        events = []
        for due, minute in sorted(self.waiting):
            if due <= feed_time:
                events += self._take(self.waiting.pop((due, minute)))
        return events + self._end_day(feed_time - self.patience)

    def next_due(self) -> int | None:
        """Return the next time processing is due even if no more ticks arrive for this symbol."""
        day_exit = (
            [self.position.day_exit_second() + self.patience]
            if self.position.side
            else []
        )
        return min([due for due, _ in self.waiting] + day_exit, default=None)

    def retirement(self) -> int:
        """Return the time at which the state can be evicted, unless more ticks arrive."""
        return (
            max(self.expiry_day, self.bar.minute // DAY if self.bar else 0)
            + 1
            + STATE_TTL_DAYS
        ) * DAY

    def _take(self, bar_slice: Slice) -> list[PositionEvent]:
        if not bar_slice.is_complete() or (
            self.bar and bar_slice.minute <= self.bar.minute
        ):
            return []
        events = self._end_day(bar_slice.minute)
        self.bar = bar_slice
        events += self._decide(bar_slice.minute)
        self._finish_candle()
        return events

    def _end_day(self, second: float) -> list[PositionEvent]:
        if self.position.side and second >= self.position.day_exit_second():
            return self.position.leave(
                self.position.day_exit_second(), self.bar.close, DAY_EXIT_REASON
            )
        return []

    def _decide(self, second: int) -> list[PositionEvent]:
        day, time = divmod(second, DAY)
        if day < self.first_day or not self.candles or not _OPEN <= time < _DAY_EXIT:
            return []
        close = self.bar.candle_close()
        entry_blocked = (
            day == self.expiry_day and time >= _LAST_EXPIRY_ENTRY
        ) or second == self.position.entry_second
        signal = (0, nan) if entry_blocked else self._signal(close)
        return self.position.follow(
            [
                CandleContext(
                    second, self.bar.close, close, *self.candles[0][1:], *signal
                )
            ]
        )

    def _signal(self, close: float) -> tuple[int, float]:
        """Return the side and stop price of the most recent reversal confirmed by ``close``."""
        for candle in self.candles:
            if candle.broke_low and candle.open > candle.close and close > candle.high:
                return 1, min(candle.low, self.candles[0].low)
            if candle.broke_high and candle.open < candle.close and close < candle.low:
                return -1, max(candle.high, self.candles[0].high)
        return 0, nan

    def _finish_candle(self) -> None:
        bar = self.bar
        previous = self.candles[0] if self.candles else bar
        open_ = floor_to_tick_scalar((previous.open + previous.close) / 2)
        close = bar.candle_close()
        self._remember(
            open_, max(open_, close, bar.high), min(open_, close, bar.low), close
        )

    def _remember(self, open_: float, high: float, low: float, close: float) -> None:
        period = self.settings.band_period
        breakouts = (False, False)
        self.closes = [*self.closes[1 - period :], close]
        if len(self.closes) == period:
            mean = sum(self.closes) / period
            band_offset = (
                self.settings.band_multiplier
                * dist(self.closes, (mean,) * period)
                / sqrt(period - 1)
            )
            breakouts = (
                high - mean - band_offset > PRICE_TOLERANCE,
                mean - low - band_offset > PRICE_TOLERANCE,
            )
        self.candles = [
            Candle(open_, high, low, close, *breakouts),
            *self.candles[: MAX_CONFIRMATION_BARS - 1],
        ]
