"""Predict block boundary states for recurrences that never converge from different initial states.

On flat prices, supertrend's inactive band resets in a cycle that depends on the first bar, and a rounded average
stalls slightly above or below its target, depending on the direction it came from. Correcting such a series
sequentially would take one pass per block. However, only a few states are possible at a boundary, so all blocks run
speculatively in parallel: each warms up from several initial states and runs every resulting state to the block's end.
Chaining these transitions across the boundaries then gives the true states. A misprediction only costs time, because
every boundary is still validated afterwards.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise, product
from math import nan

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.operators.groups import map_sorted_groups
from tickloom.operators.recurrences import (
    ENTRY,
    OWN,
    STATE,
    Recurrence,
    StepResult,
    input_columns,
)

# Maps a recurrence's start state for a block, plus the start states of its dependencies, to its end state.
TRANSITIONS = "_routes"

# Number of rows before a boundary at which to try a reset, and number of states to sample between two extremes.
_RECENT_ROWS, _STATES_BETWEEN = 256, 32

# Only the most likely variants of an output are passed to downstream recurrences, which bounds the work per block.
_MAX_PROPAGATED_VARIANTS = 3


def _encode_start_key(recurrence_index: int, states: dict[int, bytes]) -> bytes:
    return b"%d:" % recurrence_index + b"".join(states[i] for i in sorted(states))


def _candidate_warm_up_states(
    recurrence: Recurrence, inputs: list[np.ndarray]
) -> Iterator[StepResult]:
    """Yield a recurrence's candidate states after warm-up, each with its outputs for the last warm-up rows."""
    yield recurrence.step(list(recurrence.start), *inputs)
    recent = [values[-_RECENT_ROWS:] for values in inputs]
    if bounds := [
        recurrence.step(list(start), *(values[:-_RECENT_ROWS] for values in inputs))[0]
        for start in recurrence.extremes
    ]:
        for state in dict.fromkeys(
            map(tuple, [*bounds, *np.linspace(*bounds, _STATES_BETWEEN).tolist()])
        ):
            yield recurrence.step(list(state), *recent)
    for reset, offset in product(recurrence.resets, range(len(recent[0]))):
        yield recurrence.step(list(reset), *(values[offset:] for values in recent))


def _compute_block_transitions(
    columns: dict[str, np.ndarray], boundary: int, recurrences: Sequence[Recurrence]
) -> dict:
    """Compute one block's transitions per recurrence, so only dependent recurrences multiply the candidate count."""
    # Each variant of a column is paired with the boundary states it assumes.
    variants = {name: [({}, values)] for name, values in columns.items()}
    transitions = {}
    for index, recurrence in enumerate(recurrences):
        variants[recurrence.output] = []
        for inputs in product(*(variants[name] for name in recurrence.inputs)):
            upstream_states = {
                key: state for states, _ in inputs for key, state in states.items()
            }
            for start_state, warm_up in _candidate_warm_up_states(
                recurrence, [values[:boundary] for _, values in inputs]
            ):
                states = {
                    **upstream_states,
                    index: np.array(start_state, float).tobytes(),
                }
                if _encode_start_key(index, states) not in transitions:
                    end_state, output = recurrence.step(
                        start_state, *(values[boundary:] for _, values in inputs)
                    )
                    transitions[_encode_start_key(index, states)] = np.array(
                        end_state, float
                    ).tobytes()
                    if len(variants[recurrence.output]) < _MAX_PROPAGATED_VARIANTS:
                        variants[recurrence.output].append(
                            (
                                states,
                                np.r_[
                                    [nan] * (boundary - len(warm_up)), warm_up, output
                                ],
                            )
                        )
    return transitions


def _compute_transitions(
    table: pa.Table,
    bounds: list[int],
    groups: list[str],
    recurrences: Sequence[Recurrence],
) -> pa.Table:
    transitions = []
    for start, end in pairwise(bounds):
        block = table[start:end]
        columns = input_columns(block, recurrences)
        transitions.append(
            _compute_block_transitions(
                columns, np.count_nonzero(~block[OWN].to_numpy()), recurrences
            )
        )
    return (
        table.select(groups)
        .take(bounds[:-1])
        .append_column(TRANSITIONS, pa.array(transitions, pa.map_("binary", "binary")))
    )


def explore(
    rows: DataFrame, groups: Sequence[str], recurrences: Sequence[Recurrence]
) -> DataFrame:
    """Compute the TRANSITIONS map for each block. Takes the same input rows as ``fold``."""
    schema = rows.selectExpr(
        *groups, f"CAST(NULL AS map<binary, binary>) AS {TRANSITIONS}"
    ).schema
    return map_sorted_groups(
        rows,
        groups,
        "ts",
        partial(_compute_transitions, groups=groups, recurrences=recurrences),
        schema,
    )


def predict_start_states(
    boundaries: DataFrame,
    key: list[str],
    block_col: str,
    recurrences: Sequence[Recurrence],
) -> DataFrame:
    """Like ``blocks.wrong_starts``, for boundaries with TRANSITIONS. A task receives one row per block of a series."""
    byte_ranges = list(
        pairwise(
            accumulate(
                (8 * len(recurrence.start) for recurrence in recurrences), initial=0
            )
        )
    )
    dependencies: dict[str, set[int]] = {}
    for index, recurrence in enumerate(recurrences):
        dependencies[recurrence.output] = {index}.union(
            *(dependencies.get(name, ()) for name in recurrence.inputs)
        )

    def predict_end_state(boundary: dict, start: bytes) -> bytes:
        """Look up the block's end state for the given start state.

        If no transition matches, assume that a state the block left unchanged passes through, and that any other
        converges to the end state already computed.
        """
        states, entry_states, exit_states = (
            [packed[a:b] for a, b in byte_ranges]
            for packed in (start, boundary[ENTRY], boundary[STATE])
        )
        transitions = dict(boundary[TRANSITIONS])
        predicted = []
        for index, lineage in enumerate(dependencies.values()):
            fallback = (
                states[index]
                if entry_states[index] == exit_states[index]
                else exit_states[index]
            )
            predicted.append(
                transitions.get(
                    _encode_start_key(index, {i: states[i] for i in lineage}), fallback
                )
            )
        return b"".join(predicted)

    def propagate_states(series: pa.Table) -> pa.Table:
        series = series.sort_by(block_col)
        starts = [series[ENTRY][0].as_py()]
        for boundary in series[: len(series) - 1].to_pylist():
            starts.append(
                boundary[STATE]
                if starts[-1] == boundary[ENTRY]
                else predict_end_state(boundary, starts[-1])
            )
        later_blocks = series.select([*key, block_col, ENTRY]).append_column(
            "_start", pa.array(starts)
        )[1:]
        return later_blocks.append_column("_after", series["ts"][: len(later_blocks)])

    schema = boundaries.selectExpr(
        *key, block_col, ENTRY, f"{STATE} AS _start", "ts AS _after"
    ).schema
    predictions = boundaries.groupBy(*key).applyInArrow(propagate_states, schema)
    return predictions.filter(f"{ENTRY} != _start").select(
        *key, block_col, "_after", "_start"
    )
