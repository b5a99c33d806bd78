"""Test that aggregating ticks into slices uses bounded memory regardless of a task's input size."""

import numpy as np
import pyarrow as pa

from tickloom.streaming import slices

N_TICKS = 1_000_000


def make_synthetic_ticks(due_time_fn, batch_size):
    """Yield Arrow record batches for 100 instruments, each with two ticks per second."""
    for start in range(0, N_TICKS, batch_size):
        seq = np.arange(start, start + batch_size)
        arrival, minute = seq // 200, seq // 12_000 * 60
        key_columns = {
            "instrument_token": seq % 100,
            "kind": pa.repeat(slices.MARKET, batch_size),
        }
        time_columns = {
            "due": due_time_fn(arrival, minute),
            "minute": minute,
            "arrival": arrival,
        }
        yield pa.record_batch(
            {**key_columns, **time_columns, "seq": seq, "price": seq / 4}
        )


def combine_with_peak_memory(batches):
    """Return each slice's first and last sequence numbers, and the peak bytes Arrow allocated while combining."""
    seq_ranges = {}
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    for batch in slices._combine(iter(batches)):
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        columns = (
            batch[name].to_numpy().tolist()
            for name in ("instrument_token", "due", "first_seq", "last_seq")
        )
        for token, due, first, last in zip(*columns):
            seq_ranges[token, due] = seq_ranges.get((token, due), (first,))[0], last
    return seq_ranges, peak_bytes


def test_per_second_slices_use_bounded_memory():
    seq_ranges, peak_bytes = combine_with_peak_memory(
        make_synthetic_ticks(lambda arrival, _: arrival + 1, 10_000)
    )
    assert len(seq_ranges) == N_TICKS // 2 and all(
        last - first == 100 for first, last in seq_ranges.values()
    )
    assert peak_bytes < 20 << 20


def test_per_minute_slices_use_bounded_memory_for_single_large_batch():
    seq_ranges, peak_bytes = combine_with_peak_memory(
        list(make_synthetic_ticks(lambda _, minute: minute + 180, N_TICKS))
    )
    assert (
        sum((last - first) // 100 + 1 for first, last in seq_ranges.values()) == N_TICKS
    )
    assert peak_bytes < 20 << 20
