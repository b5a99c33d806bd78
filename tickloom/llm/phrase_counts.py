"""Count frequent phrases (word n-grams) exactly, without materializing the rare ones as strings.

1. Store texts in segments of a few megabytes. Within each, compute a Rabin-Karp fingerprint for every n-gram from
   polynomial prefix sums. Pre-aggregate occurrences that share a fingerprint after verifying that their words match.
2. Shuffle by fingerprint. Each entry carries a count and a pointer to one occurrence in its segment, so a phrase
   emits one entry per segment regardless of its frequency.
3. Route the pointers of frequent fingerprints back to their segments and resolve them to text.
4. Aggregate by that text to separate phrases whose fingerprints collided.

A collision can only overcount a fingerprint, and step 4 corrects that. Fingerprints can therefore be short: only a
few bits more than needed to enumerate the phrases in the corpus.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from tickloom.llm.batches import (
    from_bytes,
    make_list_array,
    offsets_of,
    find_run_starts,
)
from tickloom.llm.packets import PACKET_SCHEMA, NumericPacketRouter, TextPacketRouter
from tickloom.llm.rows import sanitize_text
from tickloom.operators.skew import get_task_count
from tickloom.sources.scratch import written

# BLANKS delimit words. BREAKS delimit clauses, and a phrase never spans one.
BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"

_LETTER, _BLANK, _BREAK = range(3)
_CLASSES = bytes(
    _BLANK if byte in BLANKS else _BREAK if byte in BREAKS else _LETTER
    for byte in range(256)
)

_BASE = 0xD6E8FEB86659FD93
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_PLACE_BITS = 24

_SEGMENTS = "text binary, langs array<string>, sizes array<bigint>, borrowed array<bigint>, n_words bigint"


@dataclass(frozen=True)
class PartitioningConfig:
    """Partitioning settings. These do not affect the resulting counts.

    A task holds one segment of ``segment_bytes``, or the fingerprints of ``bucket_phrases`` occurrences. Fingerprints
    have ``spare_bits`` more bits than needed to enumerate all occurrences. For ``fan_out``, see `packets.PacketRouter`.
    """

    segment_bytes: int = 8 << 20
    bucket_phrases: int = 1 << 22
    spare_bits: int = 1
    fan_out: int = 1 << 13

    def __post_init__(self) -> None:
        if not 8 <= self.segment_bytes <= 1 << _PLACE_BITS:
            raise ValueError("a segment must hold between 8 bytes and 16 MiB")


def count_frequent_phrases(
    docs: DataFrame,
    min_count: int = 30,
    longest: int = 4,
    layout: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for n-grams of 1 to ``longest`` words seen at least ``min_count`` times.

    ASCII letters are lowercased, words are joined by a single space, and overlapping occurrences are counted. For
    each language with at least one word, the empty phrase holds the total word count, regardless of ``min_count``.

    A null ``lang`` is treated as ``und`` and a null text as empty. Texts are never truncated, and duplicate rows are
    each counted. Ids and other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        sanitize_text(expr("nvl(string(lang), 'und')")).alias("lang"),
        sanitize_text().alias("text"),
    )
    segments = texts.mapInArrow(
        lambda batches: _build_segments(batches, layout.segment_bytes, longest),
        _SEGMENTS,
    )
    row_index = monotonically_increasing_id() % (1 << 33)
    segments = written(
        segments.withColumns({"task": spark_partition_id(), "serial": row_index}),
        "segments",
    )
    stats = segments.selectExpr(
        "sum(n_words)", "max(task) + 1", "max(serial) + 1"
    ).first()
    num_words, num_tasks, segments_per_task = (value or 1 for value in stats)
    segments = segments.withColumn(
        "segment", expr(f"task * {segments_per_task}L + serial")
    )

    bits = min(max((longest * num_words).bit_length() + layout.spare_bits, 1), 62)
    num_buckets = max(
        get_task_count(docs.sparkSession),
        longest * num_words // layout.bucket_phrases + 1,
    )
    fingerprint_router = NumericPacketRouter(
        3,
        (1 << bits) // num_buckets + 1,
        num_buckets,
        layout.fan_out,
        layout.bucket_phrases,
    )
    pointer_router = NumericPacketRouter(
        2,
        longest << _PLACE_BITS,
        num_tasks * segments_per_task,
        layout.fan_out,
        layout.bucket_phrases,
    )

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            yield from fingerprint_router.send(
                _Segment(row, longest).entries(bits)
            ).to_batches()

    def filter_frequent(packets: pa.Table) -> pa.Table:
        entries = fingerprint_router.receive(packets)
        order = np.argsort(entries[0])
        starts = find_run_starts(entries[0, order])
        is_frequent = np.add.reduceat(entries[2, order], starts) >= min_count
        return pointer_router.send(
            entries[
                1:, order[np.repeat(is_frequent, np.diff(starts, append=len(order)))]
            ]
        )

    frequent = fingerprint_router.deliver(
        segments.mapInArrow(compute_fingerprints, PACKET_SCHEMA)
    ).applyInArrow(filter_frequent, PACKET_SCHEMA)
    pointers = written(frequent, "pointers")
    # Use smaller batches because a phrase string takes several times the memory of a fingerprint.
    batch_size = layout.bucket_phrases // 4 + 1
    num_partitions = max(
        get_task_count(docs.sparkSession),
        (pointers.agg(F.sum("entries")).first()[0] or 0) // batch_size + 1,
    )
    phrase_router = TextPacketRouter(num_partitions, layout.fan_out // 4, batch_size)

    def resolve_pointers(row: pa.Table, packets: pa.Table) -> pa.Table:
        return phrase_router.send(
            _Segment(row, longest).phrases(
                *pointer_router.receive(packets), num_partitions
            )
        )

    def aggregate_counts(packets: pa.Table) -> pa.Table:
        phrases = phrase_router.receive(packets).group_by(
            ["lang", "phrase"], use_threads=False
        )
        counts = phrases.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        return counts.filter(
            pc.field("count") >= pc.if_else(pc.field("phrase") == "", 1, min_count)
        )

    resolved = (
        segments.groupBy("segment")
        .cogroup(pointer_router.deliver(pointers))
        .applyInArrow(resolve_pointers, PACKET_SCHEMA)
    )
    return phrase_router.deliver(resolved).applyInArrow(
        aggregate_counts, "lang string, phrase string, count bigint"
    )


def _build_segments(
    batches: Iterator[pa.RecordBatch], size: int, longest: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate texts into rows of about ``size`` bytes, splitting long texts into chunks at word boundaries.

    Each chunk overlaps the next by a few words, counted in ``borrowed``, so phrases that start in it also end in it.
    """
    word_char = b"[^%s]" % (BLANKS + BREAKS)
    boundary_pattern = re.compile(
        b"%s*((?:[%s]+%s+){0,%d})" % (word_char, BLANKS, word_char, longest - 1)
    )

    def split_text(text: bytes) -> Iterator[tuple[bytes, int]]:
        start = 0
        while start < len(text):
            boundary = boundary_pattern.match(text, start + size // 8)
            yield text[start : boundary.end()].lower() + b"\n", len(boundary[1].split())
            start = boundary.start(1)

    def build_row(chunks: list[tuple[str, bytes, int]]) -> pa.RecordBatch:
        langs, texts, overlaps = zip(*chunks)
        in_word = (
            np.frombuffer((text := b"".join(texts)).translate(_CLASSES), np.uint8)
            == _LETTER
        )
        fields = {
            "text": zstandard.compress(text),
            "langs": langs,
            "sizes": list(map(len, texts)),
        }
        fields |= {
            "borrowed": overlaps,
            "n_words": np.count_nonzero(in_word[:-1] > in_word[1:]),
        }
        return pa.RecordBatch.from_pylist([fields])

    buffer, buffered_bytes = [], 0
    for batch in batches:
        for lang, text in zip(
            batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary())
        ):
            for chunk, overlap in split_text(text.as_py()):
                buffer.append((lang, chunk, overlap))
                if (buffered_bytes := buffered_bytes + len(chunk)) >= size:
                    yield build_row(buffer)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield build_row(buffer)


class _Segment:
    """A stored segment, split into words. A pointer encodes the segment id, a start position and a phrase length."""

    def __init__(self, row: pa.RecordBatch | pa.Table, longest: int):
        (fields,) = row.to_pylist()
        self._longest = longest
        self._first_pointer = fields["segment"] * longest << _PLACE_BITS
        text = zstandard.decompress(fields["text"])
        char_classes = np.frombuffer(text.translate(_CLASSES), np.uint8)
        in_word = char_classes == _LETTER
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        word_bytes = np.frombuffer(text.translate(None, BLANKS + BREAKS), np.uint8)
        self._words = from_bytes(
            word_bytes, offsets_of(ends - starts), pa.string()
        ).dictionary_encode()
        self._pieces = np.searchsorted(
            np.flatnonzero(char_classes == _BREAK), starts
        ).astype(np.int32)

        chunk_offsets = np.searchsorted(starts, offsets_of(fields["sizes"]))
        chunk_ids = np.repeat(np.arange(len(chunk_offsets) - 1), np.diff(chunk_offsets))
        self._langs = (
            pa.array(fields["langs"], pa.string()).dictionary_encode().take(chunk_ids)
        )
        self._own = (
            np.arange(len(starts)) < (chunk_offsets[1:] - fields["borrowed"])[chunk_ids]
        )
        self._values = _hashes(self._words, 0) ^ _hashes(self._langs, 1)

    def entries(self, bits: int) -> np.ndarray:
        """Return the fingerprint, pointer and count of each phrase in the segment."""
        word_ids = self._words.indices.to_numpy()
        lang_ids = self._langs.indices.to_numpy()
        word_keys = lang_ids.astype(np.int64) << _PLACE_BITS | word_ids
        # All arithmetic is modulo 2 ** 64. The base is odd, so it has a modular inverse.
        powers, inverses = (
            np.cumprod(np.full(len(word_ids), pow(_BASE, sign, 1 << 64), np.uint64))
            for sign in (1, -1)
        )
        prefix_sums = np.cumulative_sum(self._values * powers, include_initial=True)

        results = [np.zeros((3, 0), np.int64)]
        for length in range(1, min(self._longest, len(word_ids)) + 1):
            num_windows = len(word_ids) - length + 1
            hashes = (
                (prefix_sums[length:] - prefix_sums[:num_windows])
                * inverses[:num_windows]
                * _MIXER
            )
            positions = np.flatnonzero(
                self._own[:num_windows]
                & (self._pieces[:num_windows] == self._pieces[length - 1 :])
            )
            # Packing positions into the low bits of the hashes and sorting directly is much faster than argsort.
            sort_keys = np.sort(
                hashes[positions] >> _PLACE_BITS << _PLACE_BITS
                | positions.astype(np.uint64)
            )
            positions = (sort_keys & (1 << _PLACE_BITS) - 1).astype(np.int64)
            matches = np.flatnonzero(np.diff(sort_keys >> _PLACE_BITS) == 0)
            for i in range(length):
                matches = matches[
                    word_keys[positions[matches] + i]
                    == word_keys[positions[matches + 1] + i]
                ]
            run_starts = np.delete(np.arange(len(positions)), matches + 1)
            pointers = (
                self._first_pointer + positions[run_starts] * self._longest + length - 1
            )
            fingerprints = (hashes[positions[run_starts]] >> 64 - bits).astype(np.int64)
            results.append(
                np.stack(
                    [fingerprints, pointers, np.diff(run_starts, append=len(positions))]
                )
            )
        return np.hstack(results)

    def phrases(
        self, pointers: np.ndarray, counts: np.ndarray, num_partitions: int
    ) -> pa.Table:
        """Resolve pointers to phrases with their counts, and add each language's word count as the empty phrase.

        Rows are hash-partitioned into ``num_partitions``, so identical phrases get the same ``target``.
        """
        positions, extra_words = np.divmod(
            pointers - self._first_pointer, self._longest
        )
        offsets = offsets_of(extra_words + 1)
        word_indices = np.repeat(positions - offsets[:-1], extra_words + 1) + np.arange(
            offsets[-1]
        )
        phrase_texts = pc.binary_join(
            make_list_array(
                self._words.take(word_indices).dictionary_decode(), offsets
            ),
            " ",
        )
        langs = self._langs.dictionary
        word_counts = np.bincount(
            self._langs.indices.to_numpy()[self._own], minlength=len(langs)
        )
        hashes = np.append(
            np.add.reduceat(self._values[word_indices], offsets[:-1]),
            _hashes(langs.dictionary_encode(), 1),
        )
        return pa.table(
            {
                "target": (hashes % num_partitions).astype(np.int64),
                "lang": pa.concat_arrays(
                    [self._langs.take(positions).dictionary_decode(), langs]
                ),
                "phrase": pa.concat_arrays([phrase_texts, pa.repeat("", len(langs))]),
                "count": np.append(counts, word_counts),
            }
        )


def _hashes(strings: pa.DictionaryArray, seed: int) -> np.ndarray:
    distinct_values = strings.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    value_hashes = np.array(
        [xxhash.xxh3_64_intdigest(value, seed) for value in distinct_values], np.uint64
    )
    return value_hashes[strings.indices.to_numpy()]
