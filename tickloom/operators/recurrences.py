"""Recurrences that window functions cannot express, and the Arrow pass that evaluates them.

A step function takes a state and one array per input column, and returns the new state and the output
values. A state is a fixed number of floats, regardless of history length. NaN represents null throughout.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from math import isnan, nan

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickloom.functions.prices import floor_to_tick_scalar
from tickloom.operators.groups import map_sorted_groups
from tickloom.operators.scan import AffineScan, ScanState

State = list[float]
StepResult = tuple[State, Sequence[float]]

# Internal columns of a fold. OWN is true for output rows and false for warm-up rows. STATE is the state
# of all recurrences after a row, where known; ENTRY is the state before a group's first output row.
# States are packed doubles because they compare bit for bit, and Arrow is slow with mostly null arrays.
OWN, STATE, ENTRY = "_own", "_state", "_entry"

# Derived input available to every recurrence: a row's ``ts`` as days since the epoch.
DAY_NUMBER = "_day_number"

# exp(-x) underflows to 0 in doubles well before x reaches this, so further weight decay need not be tracked.
_UNDERFLOW_EXPONENT = 800


@dataclass(frozen=True)
class Recurrence:
    """A recurrence that computes ``output`` from ``inputs``: numeric columns or outputs of earlier recurrences.

    ``memory`` is the number of warm-up rows after which an incorrect initial state usually has no effect. If it still
    does, the correct state is searched for between the states reached from the two ``extremes``, and among those
    reached by applying one of the ``resets`` at a recent row. All three only affect how often a block of a long
    series is recomputed, never the result.
    """

    output: str
    inputs: tuple[str, ...]
    step: Callable[..., StepResult]
    start: tuple[float, ...] = ()
    memory: int = 0
    extremes: tuple[tuple[float, ...], ...] = ()
    resets: tuple[tuple[float, ...], ...] = ()


def exponential_step(
    state: State, values: np.ndarray, days: np.ndarray, *, scan: AffineScan
) -> StepResult:
    """Compute an exponential moving average. Over a ``gap`` of nulls it is forward-filled while its weight decays."""
    *scan_state, gap = state
    is_valid = ~np.isnan(values)
    valid_indices = np.flatnonzero(is_valid)
    scan_state, averages = scan.run(
        ScanState(*scan_state),
        values[valid_indices],
        days[valid_indices],
        np.diff(valid_indices, prepend=-1 - gap),
    )
    if len(valid_indices):
        gap = len(values) - 1 - valid_indices[-1]
    elif not isnan(scan_state.value):
        gap += len(values)
    return [*scan_state, min(gap, _UNDERFLOW_EXPONENT // scan.alpha)], averages[
        is_valid.cumsum()
    ]


def smoothed_step(
    state: State,
    values: np.ndarray,
    days: np.ndarray,
    *,
    scan: AffineScan,
    seed_rows: int,
) -> StepResult:
    """Compute an exponential moving average seeded with the mean of the first ``seed_rows`` values. Skips nulls."""
    *scan_state, seed_count, seed_sum = state
    is_valid = ~np.isnan(values)
    seed_indices, scan_indices = np.split(
        np.flatnonzero(is_valid), [int(seed_rows - seed_count)]
    )
    for value in values[seed_indices].tolist():
        seed_count = seed_count + 1
        seed_sum = seed_sum + value
        if seed_count == seed_rows:
            scan_state = ScanState(value=seed_sum / seed_rows)
            seed_sum = 0.0
    scan_state, averages = scan.run(
        ScanState(*scan_state), values[scan_indices], days[scan_indices]
    )
    return [*scan_state, seed_count, seed_sum], np.append(
        np.full(len(seed_indices), nan), averages
    )[is_valid.cumsum()]


def wilder_step(state: State, values: np.ndarray, *, period: int) -> StepResult:
    """Compute Wilder's average bar by bar, for indicators whose ties depend on textbook rounding. Skips nulls."""
    (average,), prev_weight, total_weight = state, period - 1.0, float(period)
    remaining = iter(values.tolist())
    leading_values = []
    while isnan(average) and (value := next(remaining, None)) is not None:
        leading_values.append(average := value)
    averages = [
        (
            average
            if isnan(value)
            else (average := (average * prev_weight + value) / total_weight)
        )
        for value in remaining
    ]
    return [average], leading_values + averages


def ratchet_step(
    state: State,
    middles: np.ndarray,
    ranges: np.ndarray,
    closes: np.ndarray,
    *,
    period: int,
    multiplier: float,
) -> StepResult:
    """Compute the Supertrend line from upper and lower bands that only tighten until a close crosses them."""
    warmup_count, upper, lower, line, prev_close = state
    band_offsets, lines = multiplier * ranges, []
    for basic_upper, basic_lower, close in zip(
        (middles + band_offsets).tolist(),
        (middles - band_offsets).tolist(),
        closes.tolist(),
    ):
        if warmup_count < period:
            warmup_count += 1
        else:
            was_downtrend = line == upper
            if basic_upper < upper or prev_close > upper:
                upper = basic_upper
            if basic_lower > lower or prev_close < lower:
                lower = basic_lower
            line = (
                upper if (close <= upper if was_downtrend else close < lower) else lower
            )
        prev_close = close
        lines.append(line)
    return [warmup_count, upper, lower, line, prev_close], lines


def candle_open_step(
    state: State, first_opens: np.ndarray, closes: np.ndarray
) -> StepResult:
    """Compute the Heikin-Ashi open: the previous candle's body midpoint, floored to a tick. Skips missing candles."""
    is_valid = ~np.isnan(closes)
    opens = np.full(len(closes), nan)
    if is_valid.any():
        initial_open = current_open = (
            float(first_opens[is_valid][0]) if isnan(state[0]) else state[0]
        )
        next_opens = [
            current_open := floor_to_tick_scalar((current_open + close) / 2)
            for close in closes[is_valid].tolist()
        ]
        state, opens[is_valid] = [current_open], [initial_open, *next_opens[:-1]]
    return state, opens


def recent_sum_step(state: State, values: np.ndarray) -> StepResult:
    """Compute a rolling sum of the last ``len(state)`` non-null values, with no limit on lookback."""
    is_valid = ~np.isnan(values)
    window_size = len(state)
    buffer = np.concatenate([state, values[is_valid]])
    totals = sum(
        buffer[offset : len(buffer) - window_size + 1 + offset]
        for offset in range(window_size)
    )
    return buffer[-window_size:].tolist(), totals[is_valid.cumsum()]


def formula_step(
    state: State, *inputs: np.ndarray, formula: Callable[..., np.ndarray]
) -> StepResult:
    """Apply a stateless formula between two recurrences, which avoids a second Arrow pass."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return state, formula(*inputs)


def input_columns(
    table: pa.Table, recurrences: Sequence[Recurrence]
) -> dict[str, np.ndarray]:
    """Return the recurrences' input columns as float arrays, excluding those that a recurrence produces."""

    def to_float_array(name: str) -> np.ndarray:
        if name == DAY_NUMBER:
            return table["ts"].to_numpy().astype("datetime64[D]").astype(float)
        return table[name].cast(pa.float64(), safe=False).to_numpy()

    input_names = {name for recurrence in recurrences for name in recurrence.inputs} - {
        recurrence.output for recurrence in recurrences
    }
    return {name: to_float_array(name) for name in input_names}


def _advance(
    recurrences: Sequence[Recurrence],
    packed_state: bytes,
    columns: dict[str, np.ndarray],
    rows: slice,
) -> bytes:
    """Run the recurrences over ``rows``, filling the output columns in place, and return the new packed state."""
    if rows.start == rows.stop:
        return packed_state
    state_values = iter(np.frombuffer(packed_state).tolist())
    next_state = []
    for recurrence in recurrences:
        state = list(islice(state_values, len(recurrence.start)))
        state, columns[recurrence.output][rows] = recurrence.step(
            state, *(columns[name][rows] for name in recurrence.inputs)
        )
        next_state += state
    return np.array(next_state, dtype=float).tobytes()


def _fold_groups(
    table: pa.Table, bounds: list[int], recurrences: Sequence[Recurrence]
) -> pa.Table:
    outputs = {
        recurrence.output: np.full(table.num_rows, nan) for recurrence in recurrences
    }
    columns = input_columns(table, recurrences) | outputs
    is_output = table[OWN].to_numpy()
    has_state = table[STATE].is_valid().to_numpy()
    initial_state = np.array(
        [value for recurrence in recurrences for value in recurrence.start], dtype=float
    ).tobytes()

    entry_states = []
    exit_states = []
    group_ending_at = np.full(table.num_rows, -1)
    for start, end in pairwise(bounds):
        output_start = end - np.count_nonzero(is_output[start:end])
        state = initial_state
        if len(seed_indices := np.flatnonzero(has_state[start:output_start])):
            start += int(seed_indices[-1]) + 1
            state = table[STATE][start - 1].as_py()
            if len(state) != len(initial_state):
                raise ValueError(
                    "this carry was made by other indicators or by another version of them"
                )
        group_ending_at[end - 1] = len(entry_states)
        entry_states.append(
            _advance(recurrences, state, columns, slice(start, output_start))
        )
        exit_states.append(
            _advance(recurrences, entry_states[-1], columns, slice(output_start, end))
        )

    table = table.drop_columns([OWN, STATE])
    for name, data in outputs.items():
        table = table.append_column(name, pa.array(data, mask=np.isnan(data)))
    state_indices = pa.array(group_ending_at, mask=group_ending_at < 0)
    for name, states in ((ENTRY, entry_states), (STATE, exit_states)):
        table = table.append_column(
            name, pa.array(states, pa.binary()).take(state_indices)
        )
    return table.filter(is_output)


def null_state() -> Column:
    return lit(None).cast("binary")


def fold(
    rows: DataFrame, groups: Sequence[str], recurrences: Sequence[Recurrence]
) -> DataFrame:
    """Run the recurrences over each bounded group in ``ts`` order and return the rows where OWN is true.

    A group resumes from the last STATE among its warm-up rows or, if there is none, starts from the initial
    state at its first row. ENTRY and STATE are populated on its last row.
    """
    output_fields = [f"`{recurrence.output}` double" for recurrence in recurrences]
    output_fields += [f"{ENTRY} binary", f"{STATE} binary"]
    schema = StructType(
        [*rows.drop(OWN, STATE).schema, *StructType.fromDDL(", ".join(output_fields))]
    )
    return map_sorted_groups(
        rows, groups, "ts", partial(_fold_groups, recurrences=recurrences), schema
    )
