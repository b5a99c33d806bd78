from math import nan

import pytest

from tickloom.strategy.positions import CandleContext, Position
from tickloom.strategy.settings import DEFAULT_SETTINGS_FILE, Settings


def simulate_trade(side, candles):
    """Run a position over the candles and return its events.

    Each candle is (close, signal stop loss, previous low, previous close, breakout flag).
    Candles describe a long trade and are mirrored for the short side.
    """
    contexts = []
    for second, (close, stop, level, prev_close, breakout) in enumerate(candles, 1):
        prev = (
            (nan, level, prev_close, breakout, False)
            if side > 0
            else (-level, nan, -prev_close, False, breakout)
        )
        contexts.append(
            CandleContext(
                second,
                0.0,
                side * close,
                *prev,
                side if stop else 0,
                side * (stop or nan)
            )
        )
    events = Position().follow(contexts)
    return [
        (event.second, event.reason or event.event, event.mark and side * event.mark)
        for event in events
    ]


@pytest.mark.parametrize("side", [1, -1])
def test_trailing_stop_starts_on_breakout_only_tightens_and_triggers_exit(side):
    candles = [
        (100, 90, 95, 99, False),
        (90, None, 96, 100, False),
        (104, None, 97, 103, True),
        (105, 99, 96, 97, False),
        (105, None, 101, 104, False),
        (105, None, 99, 100, False),
    ]
    reason = "UBB" if side > 0 else "LBB"
    assert simulate_trade(side, candles) == [
        (1, "entry", None),
        (3, "mark", 97),
        (5, "mark", 101),
        (6, reason, 101),
    ]


@pytest.mark.parametrize("side", [1, -1])
def test_single_candle_can_stop_out_reenter_and_set_trailing_stop(side):
    events = simulate_trade(side, [(100, 90, 95, 99, True), (89, 80, 85, 86, True)])
    assert events[2:] == [(2, "SL HIT", 95), (2, "entry", None), (2, "mark", 85)]


def test_settings_are_parsed_and_validated_from_csv(tmp_path):
    assert Settings.from_csv(DEFAULT_SETTINGS_FILE) == Settings()
    (tmp_path / "desk.csv").write_text(
        "\ufeffband_period,30.0\r\n\r\nstrike_deviation, 2\r\n", encoding="utf-8"
    )
    assert Settings.from_csv(tmp_path / "desk.csv") == Settings(30, 2, 2)
    for invalid_line in ("band_perod,30", "band_period,1", "band_multiplier,0"):
        (tmp_path / "desk.csv").write_text(invalid_line)
        with pytest.raises(ValueError, match="band_"):
            Settings.from_csv(tmp_path / "desk.csv")
