"""Byte-level BPE that distributes a long text across tasks and produces the same token IDs as a single pass.

A text is split into overlapping chunks, and each chunk is pre-tokenized independently. A chunk's first boundaries may
be wrong, but the split pattern has no lookbehind, so two adjacent chunks agree from their first common boundary
onward. Chunks are stitched at that boundary (the ``seam``), and the pre-tokens between seams are encoded. A text that
fits in one chunk needs no stitching and is never shuffled.
"""

import base64
import sys
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lag,
    lead,
    length,
    lit,
    struct,
)

from tickloom.functions.columns import ColumnOrName
from tickloom.llm.batches import (
    SLICE_BYTES,
    WorkerCache,
    get_bytes_and_offsets,
    from_bytes,
    make_list_array,
    offsets_of,
    text_batch_udf,
    spans,
    make_struct_array,
    split_batches_by_bytes,
)
from tickloom.llm.rows import explode_copies, row_key, sanitize_text
from tickloom.sources.scratch import written

# The pre-tokenization pattern used with the public 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Length of the longest contraction. Spurious boundaries can only occur within this distance of a chunk's edges.
_UNSTABLE_TAIL_LENGTH = 3

# Per-worker cache limits: the number of pre-tokens and the length of each in characters. About 50 MB in total.
_CACHED_PIECES = 300_000
_LONGEST_CACHED_PIECE = 64


class _MergeCache(dict):
    """A cache that maps each pre-token to its token IDs, packed into bytes as 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = tiktoken.Encoding(
            "one piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._encoding.encode_ordinary(piece)).tobytes()
        if len(self) >= _CACHED_PIECES:
            self.clear()
        if len(piece) <= _LONGEST_CACHED_PIECE:
            self[piece] = ids
        return ids

    def encode(self, texts: Iterable[Iterable[str]]) -> pa.Array:
        """Encode each list of pre-tokens as one list of token IDs."""
        data, offsets = get_bytes_and_offsets(
            pa.array(
                [b"".join(map(self.__getitem__, text)) for text in texts], pa.binary()
            )
        )
        return make_list_array(data.view("i"), offsets // 4)


class _PreTokenizer:
    """Splits a text into pre-tokens."""

    def __init__(self) -> None:
        self._find_all = regex.compile(SPLIT_PATTERN).findall
        # regex may support a newer Unicode version than tiktoken, which treats the added letters and digits as symbols.
        alphanumerics = "".join(
            regex.findall(
                r"[\p{L}\p{N}]+", "".join(map(chr, range(sys.maxunicode + 1)))
            )
        )
        byte_ranks = {bytes([value]): value for value in range(256)}
        symbol_filter = tiktoken.Encoding(
            "sieve",
            pat_str=r"[^\p{L}\p{N}]",
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        self._newer = frozenset(
            bytes(symbol_filter.encode_ordinary(alphanumerics)).decode()
        )
        self._as_symbols = dict.fromkeys(map(ord, self._newer), "*")

    def pieces(self, text: str) -> list[str]:
        if text.isascii() or self._newer.isdisjoint(text):
            return self._find_all(text)
        return list(
            _split_at_offsets(
                text,
                accumulate(map(len, self._find_all(text.translate(self._as_symbols)))),
            )
        )

    def boundaries(self, texts: pa.Array, chunks: "Chunks") -> pa.Array:
        """Return each chunk's pre-token ``lengths`` and the boundaries in its ``head`` and ``tail`` overlaps."""
        lengths = [
            np.fromiter(map(len, self.pieces(text)), np.int32)
            for text in texts.to_pylist()
        ]
        offsets = list(map(offsets_of, lengths))
        list_type = pa.list_(pa.int64())
        return make_struct_array(
            lengths=pa.array([chunk_lengths.tobytes() for chunk_lengths in lengths]),
            head=pa.array(
                [
                    bounds[bounds <= chunks.overlap - _UNSTABLE_TAIL_LENGTH]
                    for bounds in offsets
                ],
                list_type,
            ),
            tail=pa.array(
                [bounds[bounds >= chunks.stride] - chunks.stride for bounds in offsets],
                list_type,
            ),
        )


def _split_at_offsets(text: str, end_offsets: Iterable[int]) -> Iterator[str]:
    return (text[start:end] for start, end in pairwise(chain([0], end_offsets)))


def _parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.strip().splitlines())
    }


def _spellings(rank_file: bytes) -> pa.Array:
    tokens_by_rank = {rank: token for token, rank in _parse_ranks(rank_file).items()}
    return pa.array(
        [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)],
        pa.large_binary(),
    )


@dataclass(frozen=True)
class Chunks:
    """Chunking settings: a chunk starts every ``stride`` characters and overlaps the next by ``overlap`` characters."""

    stride: int = 32_768
    overlap: int = 256

    def __post_init__(self) -> None:
        if not _UNSTABLE_TAIL_LENGTH < self.overlap <= self.stride:
            raise ValueError(
                f"the overlap must be more than {_UNSTABLE_TAIL_LENGTH} and at most the stride"
            )


class ByteBpe:
    """A BPE encoder and decoder loaded from a ``.tiktoken`` rank file, without special tokens."""

    def __init__(self, spark: SparkSession, path: str):
        rank_file = Path(path).read_bytes()
        self._scanner = WorkerCache(spark, _PreTokenizer)
        self._merges = WorkerCache(
            spark, lambda content: _MergeCache(_parse_ranks(content)), rank_file
        )
        self._spellings = WorkerCache(spark, _spellings, rank_file)

    def encode(
        self, docs: DataFrame, chunks: Chunks = Chunks(), and_decode: bool = False
    ) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` for every row, including duplicates and rows with a null ``doc_id``.

        Null or empty text produces no tokens. If one pre-token spans an entire overlap, the adjacent chunks are
        concatenated and pre-tokenized together. Other columns are ignored, and empty input returns no rows.
        ``and_decode`` adds the decoded bytes as ``decoded``, avoiding the extra Python round trip of `decode`.
        """
        texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        fits_one_chunk = length("text") <= chunks.stride + chunks.overlap

        def encode_unchunked(batch: pa.Array) -> pa.Array:
            ids = self._merges.get().encode(
                map(self._scanner.get().pieces, batch.to_pylist())
            )
            return make_struct_array(
                ids=ids,
                decoded=(
                    self._spell(ids) if and_decode else pa.nulls(len(ids), pa.binary())
                ),
            )

        encoded = text_batch_udf(
            encode_unchunked, "ids array<int>, decoded binary", "text"
        )
        short_docs = (
            texts.filter(fits_one_chunk)
            .withColumn("encoded", encoded)
            .select("doc_id", "encoded.*")
        )
        segments = self._encode_segments(
            _stitch_chunks(self._scan(texts.filter(~fits_one_chunk), chunks), chunks)
        )
        sorted_segments = array_sort(collect_list(struct("segment", "ids")))
        long_docs = segments.groupBy("row_key", "doc_id", "copies").agg(
            flatten(sorted_segments["ids"]).alias("ids")
        )
        result = short_docs.union(
            explode_copies(long_docs).select("doc_id", "ids", self.decode("ids"))
        )
        return result if and_decode else result.drop("decoded")

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token IDs to concatenated bytes. Null lists and IDs produce no bytes; an unknown ID raises an error.

        Tokens may split a character, so the result is only guaranteed to be valid UTF-8 for a whole text.
        """

        @arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for span in spans(
                    id_lists.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES // 4
                ):
                    yield self._spell(id_lists[span])

        return decode(ids)

    def _spell(self, id_lists: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(
            self._spellings.get().take(id_lists.flatten())
        )
        return from_bytes(
            data,
            offsets[offsets_of(id_lists.value_lengths().fill_null(0).to_numpy())],
            pa.binary(),
        )

    def _scan(self, texts: DataFrame, chunks: Chunks) -> DataFrame:
        """Split texts into chunks, distribute the chunks across tasks, and find their pre-token boundaries."""

        def split_into_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches):
                row_indices, chunk_indices, chunk_texts = zip(
                    *(
                        (
                            row_index,
                            chunk_index,
                            text[start : start + chunks.stride + chunks.overlap],
                        )
                        for row_index, text in enumerate(batch["text"].to_pylist())
                        for chunk_index, start in enumerate(
                            range(0, len(text) - chunks.overlap, chunks.stride)
                        )
                    )
                )
                doc_keys = batch.drop_columns("text").take(list(row_indices))
                yield doc_keys.append_column(
                    "number", pa.array(chunk_indices)
                ).append_column("text", pa.array(chunk_texts))

        keyed = texts.select(row_key().alias("row_key"), "doc_id", "text")
        chunked = keyed.mapInArrow(
            split_into_chunks,
            "row_key binary, doc_id bigint, number bigint, text string",
        )
        deduplicated = chunked.groupBy(*chunked.columns).agg(count("*").alias("copies"))
        scan_schema = "lengths binary, head array<bigint>, tail array<bigint>"
        scan = text_batch_udf(
            lambda batch: self._scanner.get().boundaries(batch, chunks),
            scan_schema,
            "text",
        )
        return written(
            deduplicated.withColumn("scan", scan).select(
                *deduplicated.columns, "scan.*"
            ),
            "chunks",
        )

    def _encode_segments(self, segments: DataFrame) -> DataFrame:
        def split_segment(text: str, low: int, lengths: bytes | None) -> Iterable[str]:
            if lengths is None:
                return self._scanner.get().pieces(text)
            end_offsets = np.cumsum(np.frombuffer(lengths, np.int32)) - low
            return _split_at_offsets(
                text,
                end_offsets[(end_offsets > 0) & (end_offsets <= len(text))].tolist(),
            )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches):
                content = batch.select(["text", "low", "lengths"])
                ids = self._merges.get().encode(
                    split_segment(**segment) for segment in content.to_pylist()
                )
                yield batch.drop_columns(content.column_names).append_column("ids", ids)

        schema = "row_key binary, doc_id bigint, copies bigint, segment bigint, ids array<int>"
        return segments.mapInArrow(encode, schema)


def _stitch_chunks(scanned: DataFrame, chunks: Chunks) -> DataFrame:
    """Return one segment per pair of consecutive seams, with its ``text`` and its start offset ``low`` in its chunk.

    A segment keeps that chunk's ``lengths``, unless it spans several chunks that have no common boundary.
    """
    # Only the overlap boundaries are shuffled to one task per document; the chunk texts stay distributed.
    doc_window = Window.partitionBy("row_key").orderBy("number")
    first_common_boundary = array_min(
        array_intersect("head", lag("tail").over(doc_window))
    ).cast("int")
    start_offset = coalesce("seam", lit(0))
    chunk_ranges = scanned.withColumn("seam", first_common_boundary).select(
        "row_key",
        "number",
        count("seam").over(doc_window).alias("segment"),
        start_offset.alias("low"),
        (
            lead(start_offset, default=chunks.overlap).over(doc_window) + chunks.stride
        ).alias("high"),
    )
    trimmed_chunk = expr(
        "struct(number, substring(text, low + 1, high - low) AS text, low, lengths)"
    )
    segment_keys = ["row_key", "doc_id", "copies", "segment"]
    grouped = scanned.join(chunk_ranges, ["row_key", "number"]).groupBy(*segment_keys)
    return grouped.agg(
        array_sort(collect_list(trimmed_chunk)).alias("parts")
    ).selectExpr(
        *segment_keys,
        "array_join(parts.text, '') AS text",
        "parts[0].low AS low",
        "if(size(parts) = 1, parts[0].lengths, NULL) AS lengths",
    )
