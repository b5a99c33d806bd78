"""Shared helpers for Python tasks: size-bounded Arrow batches, word splitting, and per-worker caching."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tickloom.functions.columns import ColumnOrName
from tickloom.llm.rows import sanitize_text

# Intermediate arrays use tens of bytes per byte of text, so Spark's batches are processed in slices.
SLICE_BYTES = 2 << 20

# Longer texts are processed in parts of about SLICE_BYTES, and their words or tokens in batches of this size.
LOT_SIZE = 1 << 20

_WHITE_SPACE = re.compile(rb"\s")


def offsets_of(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes total at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = offsets_of(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` bytes in its ``text`` column, or a single row."""
    for batch in batches:
        for span in spans(pc.binary_length(batch["text"]).to_numpy(), max_bytes):
            yield batch[span]


def split_long_text(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a single long text into zero-copy parts at word boundaries. Yield any other array unchanged."""
    if len(texts) != 1:
        yield texts
        return
    remaining, _ = get_bytes_and_offsets(texts)
    while boundary := _WHITE_SPACE.search(remaining, SLICE_BYTES):
        yield from_bytes(remaining, np.array([0, boundary.start()]), pa.string())
        remaining = remaining[boundary.start() :]
    yield from_bytes(remaining, np.array([0, len(remaining)]), pa.string())


def lots(count: int) -> list[slice]:
    """Split ``range(count)`` into slices of at most ``LOT_SIZE`` indices."""
    return [
        slice(start, min(start + LOT_SIZE, count))
        for start in range(0, count, LOT_SIZE)
    ]


def text_batch_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str, text: ColumnOrName
) -> Column:
    """Apply ``function`` as an Arrow UDF to size-bounded slices of whole texts. It must return one value per text."""

    @arrow_udf(result_type)
    def on_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for span in spans(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
                yield function(texts[span])

    return on_texts(sanitize_text(text))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, and each value's offset into it."""
    _, offsets, data = (large_array := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_array.offset : large_array.offset + len(large_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Build a ``pa.string()`` or ``pa.binary()`` array. The inverse of `get_bytes_and_offsets`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def make_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: Any) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def sum_by_key(
    batches: Iterable[pa.RecordBatch],
    key: list[str],
    buffer_rows: int = 1 << 20,
    finish: Callable[[pa.Table], pa.Table] = lambda totals: totals,
) -> Iterator[pa.RecordBatch]:
    """Sum the other columns by ``key``, about ``buffer_rows`` rows at a time, and ``finish`` each partial result."""

    def aggregate(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        names = buffer[0].schema.names
        totals = pa.Table.from_batches(buffer).group_by(key, use_threads=False)
        totals = totals.aggregate([(name, "sum") for name in names[len(key) :]])
        return finish(totals.rename_columns(names)).to_batches()

    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= buffer_rows:
            yield from aggregate(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield from aggregate(buffer)


@dataclass(frozen=True)
class Words:
    """The words of several texts, flattened and dictionary-encoded as indices into ``distinct``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace: the space and the characters from tab to carriage return."""
        parts = list(map(cls._of_part, split_long_text(texts)))
        if len(parts) == 1:
            return parts[0]
        merged = pa.concat_arrays([part.distinct for part in parts]).dictionary_encode()
        index_map = merged.indices.to_numpy()
        part_offsets = offsets_of([len(part.distinct) for part in parts])
        indices = np.concatenate(
            [index_map[start:][parts.pop(0).indices] for start in part_offsets[:-1]]
        )
        return cls(merged.dictionary, indices, np.array([0, len(indices)]))

    @classmethod
    def _of_part(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        encoded = words.dictionary_encode()
        # Leading or trailing whitespace produces an empty string at that end of the text.
        empty_positions = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
        indices = np.delete(encoded.indices.to_numpy(), empty_positions)
        return cls(
            encoded.dictionary,
            indices,
            offsets - np.searchsorted(empty_positions, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)


class WorkerCache:
    """Evaluate ``build(*arguments)`` once per Python worker and cache the result for later tasks.

    The arguments are broadcast, so they must be plain data of a bounded size.
    """

    def __init__(self, spark: SparkSession, build: Callable[..., Any], *arguments: Any):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]
