"""Live trader that evaluates the strategy on the in-progress candle.

Trigger prices are constant within a minute. Each batch's per-second slices are therefore aggregated into running
bars with NumPy, and the position logic runs only at the start of a minute or when a trigger price is crossed.
"""

from copy import copy
from itertools import pairwise
from math import inf

import numpy as np

from tickloom.functions.clock import MINUTE
from tickloom.functions.prices import floor_to_tick_array
from tickloom.operators.ticks import MAX_TICK_DELAY
from tickloom.strategy.positions import PositionEvent
from tickloom.strategy.settings import Settings
from tickloom.streaming.trader import BarCloseTrader, Slice

# Buffered slices are compacted once their count exceeds twice the last compacted size plus this value.
_MAX_UNMERGED_SLICES = 50_000


def _select_slices(batch: Slice, indexer: np.ndarray | slice) -> Slice:
    return Slice(*(values[indexer] for values in batch))


def _compute_running_bars(batch: Slice) -> Slice:
    """Return each minute's cumulative OHLC bar at every due time of its slices, sorted by due time."""
    batch = _select_slices(batch, np.lexsort((batch.due, batch.minute)))

    def running_argmax(prices: np.ndarray, sort_key: np.ndarray) -> np.ndarray:
        # Later minutes rank above all earlier ones, so the running maximum resets at each minute boundary.
        sorted_idx = np.lexsort((sort_key, ~np.isnan(prices), batch.minute))
        return sorted_idx[np.maximum.accumulate(np.argsort(sorted_idx))]

    open_idx = running_argmax(batch.open, ~batch.first_seq)
    close_idx = running_argmax(batch.close, batch.last_seq)
    bars = batch._replace(
        first_seq=batch.first_seq[open_idx],
        last_seq=batch.last_seq[close_idx],
        open=batch.open[open_idx],
        high=batch.high[running_argmax(batch.high, batch.high)],
        low=batch.low[running_argmax(batch.low, -batch.low)],
        close=batch.close[close_idx],
    )
    bars = _select_slices(
        bars, np.append((np.diff(bars.due) != 0) | (np.diff(bars.minute) != 0), True)
    )
    return _select_slices(bars, np.lexsort((bars.minute, bars.due)))


class IntrabarTrader(BarCloseTrader):
    """Evaluates the in-progress candle after every second in which it received ticks.

    Every tick within the allowed lateness is used. A future-dated tick is buffered until its minute starts. A delayed
    tick updates its own bar, and therefore the candles used for later decisions. A bar is finalized once the feed
    clock has advanced too far for any such update.
    """

    patience = 0
    tick_due = "greatest(arrival, minute) + 1"

    def __init__(self, settings: Settings, first_day: int, state: dict):
        super().__init__(settings, first_day, state)
        self.open_bars = {
            bar.minute: bar for bar in map(Slice._make, state.get("open_bars", []))
        }
        self._received: list[Slice] = []
        self._room = _MAX_UNMERGED_SLICES

    def save(self) -> dict:
        return {**super().save(), "open_bars": list(self.open_bars.values())}

    def receive(self, batch: Slice) -> None:
        """Buffer slices, compacting to a few per second however many tasks and chunks a symbol's ticks span."""
        self._received.append(batch)
        self._room -= len(batch.due)
        if self._room < 0:
            # Merging is idempotent, so a running bar can replace its last slice.
            merged = _compute_running_bars(
                Slice(*map(np.concatenate, zip(*self._received)))
            )
            self._received, self._room = [merged], len(
                merged.due
            ) + _MAX_UNMERGED_SLICES

    def advance(self, clock: float) -> list[PositionEvent]:
        finalized_minute = self.bar.minute if self.bar else -inf
        self.open_bars = {
            minute: bar
            for minute, bar in self.open_bars.items()
            if minute > finalized_minute
        }
        # Setting due to the start of the minute sorts an open bar before that minute's slices, which are all due later.
        pending = [
            *self.waiting.values(),
            *(bar._replace(due=minute) for minute, bar in self.open_bars.items()),
        ]
        batches = [
            *self._received,
            *([Slice(*map(np.array, zip(*pending)))] if pending else []),
        ]
        self.waiting, self._received, events = {}, [], []
        if batches:
            batch = Slice(*map(np.concatenate, zip(*batches)))
            super().receive(_select_slices(batch, batch.due > clock))
            due_slices = _select_slices(
                batch, (batch.due <= clock) & (batch.minute > finalized_minute)
            )
            if (due_slices.due > due_slices.minute).any():
                bars = _compute_running_bars(due_slices)
                events = self._follow(_select_slices(bars, bars.due > bars.minute))
        return events + self._provisional()._end_day(clock)

    def _follow(self, bars: Slice) -> list[PositionEvent]:
        def get_bar(idx: int) -> Slice:
            return Slice(*(values.item(idx) for values in bars))

        closes = floor_to_tick_array(
            (bars.open + bars.high + bars.low + bars.close) / 4
        )
        events = []
        view = self._provisional()
        for idx, end_idx in pairwise(
            [0, *(np.flatnonzero(np.diff(bars.minute)) + 1).tolist(), len(closes)]
        ):
            second = bars.due.item(idx)
            latest_bar = get_bar(end_idx - 1)
            events += view._end_day(second)
            self._finish_bars(
                before=min(latest_bar.minute, second - MINUTE - MAX_TICK_DELAY)
            )
            self.open_bars[latest_bar.minute] = latest_bar
            view = self._provisional()
            while idx < end_idx and view.bar.minute == latest_bar.minute:
                view.bar = get_bar(idx)
                new_events = (
                    view._decide(view.bar.due) if view.bar.is_complete() else None
                )
                events += new_events or []
                idx += 1
                if new_events == [] and idx < end_idx:
                    low, high = view._quiet_range()
                    crossed = (closes[idx:end_idx] < low) | (closes[idx:end_idx] > high)
                    idx = idx + int(crossed.argmax()) if crossed.any() else end_idx
            view.bar = self.open_bars[view.bar.minute]
        return events

    def _provisional(self) -> "IntrabarTrader":
        """Return a shallow copy that shares this trader's position, with all but the latest open bar finalized."""
        view = copy(self)
        if self.open_bars:
            view._finish_bars(before=max(self.open_bars))
            (view.bar,) = view.open_bars.values()
        return view

    def _finish_bars(self, before: int) -> None:
        for minute in sorted(minute for minute in self.open_bars if minute < before):
            self.bar = self.open_bars[minute]
            if self.bar.is_complete():
                self._finish_candle()
        self.open_bars = {
            minute: bar for minute, bar in self.open_bars.items() if minute >= before
        }

    def _quiet_range(self) -> tuple[float, float]:
        """Return the range of candle closes that does not hit the stop or, when flat, confirm a reversal."""
        if self.position.side:
            return (
                (self.position.stop, inf)
                if self.position.side > 0
                else (-inf, self.position.stop)
            )
        low = max(
            (candle.low for candle in self.candles if candle.broke_high), default=-inf
        )
        return low, min(
            (candle.high for candle in self.candles if candle.broke_low), default=inf
        )
