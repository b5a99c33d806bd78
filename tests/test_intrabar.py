"""Compare the intrabar trader, which skips idle seconds, with a reference that fully recomputes every second."""

import json
import random
import tracemalloc
from functools import reduce
from itertools import groupby
from math import inf

import numpy as np
import pytest

from tickloom.strategy.positions import Position
from tickloom.strategy.settings import Settings
from tickloom.streaming.intrabar import IntrabarTrader
from tickloom.streaming.trader import BarCloseTrader, Slice

SETTINGS = Settings(band_period=4, band_multiplier=0.7)


def make_synthetic_ticks(seed: int) -> list[tuple[int, Slice]]:
    """Return (arrival time, slice) pairs for on-time ticks that continue past the end-of-day exit.

    About one in six has an event time up to two minutes before or after its arrival time.
    """
    rng, price, ticks = random.Random(seed), 500.0, []
    for seq, arrival in enumerate(
        sorted(rng.choices(range(14 * 3600 + 1800, 15 * 3600 + 1800), k=700))
    ):
        price += rng.randint(-4, 4) / 4
        minute = (
            (arrival - (rng.randint(-119, 119) if rng.random() < 1 / 6 else 0))
            // 60
            * 60
        )
        ticks.append(
            (
                arrival,
                Slice(
                    max(arrival, minute) + 1,
                    minute,
                    seq,
                    seq,
                    price,
                    price,
                    price,
                    price,
                ),
            )
        )
    return ticks


def recompute_events(slices: list[Slice]) -> list:
    position, bars, events = Position(), {}, []
    for (due_second, minute), group in groupby(
        sorted(slices), key=lambda bar_slice: bar_slice[:2]
    ):
        if position.side and due_second >= position.day_exit_second():
            events += position.leave(position.day_exit_second(), 0.0, "Day Exit")
        bars[minute] = reduce(
            Slice.merged, [*group, *([bars[minute]] if minute in bars else [])]
        )
        if minute == max(bars):
            trader = BarCloseTrader(SETTINGS, 0, {})
            for prior_minute in sorted(bars)[:-1]:
                trader.bar = bars[prior_minute]
                trader._finish_candle()
            trader.bar, trader.position = bars[minute], position
            events += trader._decide(due_second)
    return events


@pytest.mark.parametrize(
    "seed, batch_size", [(1, 700), (2, 700), (3, 50), (4, 7), (5, 1)]
)
def test_events_match_full_recompute_for_any_batch_size(seed, batch_size):
    ticks, state, events = make_synthetic_ticks(seed), "{}", []
    for start in range(0, len(ticks), batch_size):
        arrivals, slices = zip(*ticks[start : start + batch_size])
        trader = IntrabarTrader(SETTINGS, 0, json.loads(state))
        trader.receive(Slice(*map(np.array, zip(*slices[::-1]))))
        events += trader.advance(
            arrivals[-1] if start + batch_size < len(ticks) else inf
        )
        state = json.dumps(trader.save())

    expected = recompute_events([bar_slice for _, bar_slice in ticks])
    assert len(expected) > 10
    assert [
        event._replace(price=0.0) if event.reason == "Day Exit" else event
        for event in events
    ] == expected


def test_many_duplicate_slices_use_bounded_memory_and_do_not_change_events():
    ticks, state, events = make_synthetic_ticks(6), "{}", []
    tracemalloc.start()
    for start in (0, 350):
        arrivals, slices = zip(*ticks[start : start + 350])
        trader = IntrabarTrader(SETTINGS, 0, json.loads(state))
        for bar_slice in random.Random(start).sample(slices, len(slices)):
            trader.receive(Slice(*(np.full(2_000, value) for value in bar_slice)))
        events += trader.advance(inf if start else arrivals[-1])
        state = json.dumps(trader.save())
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    expected = recompute_events([bar_slice for _, bar_slice in ticks])
    assert [
        event._replace(price=0.0) if event.reason == "Day Exit" else event
        for event in events
    ] == expected
    assert len(expected) > 10 and peak_bytes < 30 << 20
