"""Shuffle billions of small entries as compressed packets, so each costs a few bytes instead of a full Spark row."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tickloom.llm.batches import find_run_starts

PACKET_SCHEMA = "target bigint, entries bigint, packet binary"


class PacketRouter(ABC):
    """Route entries to ``targets`` partitions, numbered from 0.

    Packets get smaller as a task writes to more targets. Above ``fan_out`` targets, packets are therefore routed
    through a few intermediate partitions (hubs) that repack them. This adds a second shuffle, but keeps the cost per
    entry independent of the corpus size.
    """

    def __init__(self, targets: int, fan_out: int, batch_size: int):
        self._per_hub = isqrt(targets) + 1 if targets > fan_out else 1
        self._entries_at_once = batch_size

    def send(self, entries: np.ndarray | pa.Table) -> pa.Table:
        """Encode entries as packet rows matching `PACKET_SCHEMA`."""
        return self._packed(entries, self._per_hub)

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Group packets by target, repacking them at the hubs first if needed."""

        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer, num_entries = [], 0
            for row in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                buffer.append(row)
                if (
                    num_entries := num_entries + row["entries"][0].as_py()
                ) >= self._entries_at_once:
                    yield from self._packed(
                        self.receive(pa.Table.from_batches(buffer)), 1
                    ).to_batches()
                    buffer, num_entries = [], 0
            if buffer:
                yield from self._packed(
                    self.receive(pa.Table.from_batches(buffer)), 1
                ).to_batches()

        if self._per_hub > 1:
            # Hubs are stateless, so adaptive query execution can safely split one across many tasks.
            packets = (
                packets.hint("rebalance", "target")
                .sortWithinPartitions("target")
                .mapInArrow(repack, PACKET_SCHEMA)
            )
        return packets.groupBy("target")

    @abstractmethod
    def receive(self, packets: pa.Table) -> np.ndarray | pa.Table:
        """Decode packets into their entries. Order is not guaranteed."""

    @abstractmethod
    def _packed(
        self, entries: np.ndarray | pa.Table, targets_per_packet: int
    ) -> pa.Table:
        """Encode entries into one packet per ``targets_per_packet`` consecutive targets."""


def _build_packet_table(
    targets: np.ndarray, starts: np.ndarray, packets: list[bytes]
) -> pa.Table:
    entry_counts = np.diff(starts, append=len(targets))
    return pa.table(
        {
            "target": targets[starts],
            "entries": entry_counts,
            "packet": pa.array(packets, pa.binary()),
        }
    )


class NumericPacketRouter(PacketRouter):
    """Route entries stored as the columns of a matrix with ``num_fields`` rows.

    The first field is the key. Entries are range-partitioned with ``keys_per_target`` keys per target.
    """

    def __init__(self, num_fields: int, keys_per_target: int, *router_args: int):
        super().__init__(*router_args)
        self._fields = num_fields
        self._width = keys_per_target

    def receive(self, packets: pa.Table) -> np.ndarray:
        decoded = [np.zeros((self._fields, 0), np.int64)]
        for packet in packets["packet"]:
            planes = np.frombuffer(
                zstandard.decompress(packet.as_py()), np.uint8
            ).reshape(self._fields, 8, -1)
            decoded.append(
                entries := np.stack(list(planes.transpose(1, 0, 2)), axis=2).view(
                    "<i8"
                )[:, :, 0]
            )
            np.cumsum(entries[0], out=entries[0])
        return np.hstack(decoded)

    def _packed(self, entries: np.ndarray, targets_per_packet: int) -> pa.Table:
        entries = entries.take(np.argsort(entries[0], kind="stable"), axis=1)
        targets = entries[0] // (self._width * targets_per_packet)
        packets = []
        compressor = zstandard.ZstdCompressor(1)
        for chunk in np.split(entries, starts := find_run_starts(targets), axis=1)[1:]:
            # Delta-encode the sorted keys and split values into byte planes, so high bytes compress to almost nothing.
            chunk = chunk.astype("<i8", order="C")
            chunk[0, 1:] = np.diff(chunk[0])
            planes = (
                chunk.view(np.uint8)
                .reshape(self._fields, -1, 8)
                .transpose(0, 2, 1)
                .reshape(8 * self._fields, -1)
            )
            frame = compressor.compressobj(planes.size)
            blocks = [
                frame.compress(row.tobytes())
                + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
                for row in planes
            ]
            packets.append(b"".join(blocks) + frame.flush())
        return _build_packet_table(targets, starts, packets)


class TextPacketRouter(PacketRouter):
    """Route the rows of a table by its ``target`` column. Rows are sorted so that strings can be prefix-compressed."""

    def receive(self, packets: pa.Table) -> pa.Table:
        files = (
            pq.ParquetFile(pa.BufferReader(packet.as_buffer()))
            for packet in packets["packet"]
        )
        return pa.concat_tables(file.read(use_threads=False) for file in files)

    def _packed(self, entries: pa.Table, targets_per_packet: int) -> pa.Table:
        string_cols = [
            field.name for field in entries.schema if field.type == pa.string()
        ]
        entries = entries.combine_chunks().sort_by(
            [(name, "ascending") for name in ("target", *string_cols)]
        )
        encodings = {
            name: "DELTA_BYTE_ARRAY" if name in string_cols else "BYTE_STREAM_SPLIT"
            for name in entries.column_names
        }
        write_options = dict.fromkeys(
            ["use_dictionary", "write_statistics", "store_schema"], False
        )
        targets = entries["target"].to_numpy() // targets_per_packet
        packets = []
        for start, end in zip(
            starts := find_run_starts(targets), [*starts[1:], len(targets)]
        ):
            sink = pa.BufferOutputStream()
            pq.write_table(
                entries[start:end],
                sink,
                compression="zstd",
                column_encoding=encodings,
                **write_options,
            )
            packets.append(sink.getvalue().to_pybytes())
        return _build_packet_table(targets, starts, packets)
