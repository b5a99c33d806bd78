"""Bin-pack documents into training sequences using an island-model grouping genetic algorithm.

Pieces are partitioned into fixed-size pools. Several islands, one Spark row each, evolve packings of the same pool
in separate tasks. After each epoch, a shuffle migrates every island's best packing to the next island in a ring.
The search uses only piece lengths; token ids are not needed until `sequences` assembles the output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrays_zip,
    col,
    collect_list,
    concat,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.batches import from_bytes, offsets_of, split_batches_by_bytes
from tickloom.llm.genetic import Island
from tickloom.llm.rows import sanitize_text
from tickloom.llm.tokens import TextEncoder
from tickloom.operators.skew import Census, Ordering, spread
from tickloom.sources.scratch import written

_MESSAGE_SCHEMA = pa.schema(
    {
        "pool": pa.int64(),
        "island": pa.int32(),
        "sizes": pa.list_(pa.int32()),
        "packings": pa.list_(pa.list_(pa.int32())),
        "cost": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for the genetic algorithm.

    Each pool of about ``pool_size`` pieces gets ``islands`` populations of ``population`` packings. Each population
    produces up to ``children`` offspring in each of ``epochs`` epochs, and stops early if it reaches the lower bound.
    """

    pool_size: int = 8192
    islands: int = 4
    population: int = 4
    epochs: int = 3
    children: int = 300
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.pool_size, self.islands, self.population, self.epochs) < 1
            or min(self.children, self.seed) < 0
        ):
            raise ValueError(
                "sizes and counts must be positive, children and the seed not negative"
            )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers).

    Each text is encoded in full with the tokenizer at ``tokenizer_path`` and terminated with ``end_id``; a null or
    empty text yields only ``end_id``. A document longer than ``capacity`` is split into full pieces and a remainder.
    Duplicate rows and rows with a null id are processed like any other. Other columns are ignored, and empty input
    returns no rows.
    """
    encoder = TextEncoder.per_worker(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            token_ids, offsets = encoder.get()(batch["text"])
            piece_counts = -(-np.diff(offsets) // capacity)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = (
                np.arange(len(row_indices)) - offsets_of(piece_counts)[row_indices]
            )
            piece_offsets = np.append(
                offsets[row_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": from_bytes(
                        token_ids.astype("<u4"), 4 * piece_offsets, pa.binary()
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(
    pieces: DataFrame, capacity: int = 2048, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each row of ``length`` tokens a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Existing columns with these two names are replaced, and all others pass through. Duplicate rows are packed as
    separate pieces. A row of ``capacity`` or more tokens gets its own sequence; a null or negative length is treated
    as 0. Rows of equal length are interchangeable, but the number of sequences depends only on the lengths. Empty
    input returns no rows.
    """
    size = least(greatest("length", lit(0)), lit(capacity)).cast("int")
    # Materialize the rows so the generated ids are stable. Each sequence takes the id of its first piece.
    items = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), size.alias("size")
    )
    items = written(items.withColumn("item", monotonically_increasing_id()), "pieces")

    assignments = _assign_to_sequences(
        items.where(col("size") < capacity).select("item", "size"), capacity, config
    )
    packed = items.join(assignments, "item", "left")
    return packed.selectExpr(
        "row.*",
        "coalesce(sequence_id, item) AS sequence_id",
        "coalesce(offset, 0) AS offset",
    )


def _assign_to_sequences(
    items: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return a ``sequence_id`` and ``offset`` for each ``item``, based on its ``size``."""
    size_stats = Census.of(items, "size")
    num_pools = max(1, math.ceil(size_stats.total / config.pool_size))
    # Distribute items of each size round-robin, so the sizes in a pool do not depend on file layout or order.
    numbered = Ordering.of(items, "size", "item", size_stats).with_number(
        items, "number"
    )
    pools = numbered.groupBy(expr(f"pmod(number + hash(size), {num_pools}) AS pool"))
    pools = written(
        pools.agg(array_sort(collect_list(struct("size", "item"))).alias("items")),
        "pools",
    )
    best_packings = _evolve_packings(
        pools.select("pool", col("items.size").alias("sizes")), capacity, config
    )

    binned = pools.join(best_packings, "pool").select(
        "pool", inline(arrays_zip("items", "packing"))
    )
    sequence_window = Window.partitionBy("pool", "packing").orderBy("item")
    end_offset = F.sum("size").over(sequence_window)
    assignments = binned.select("pool", "packing", "items.*").withColumns(
        {
            "sequence_id": first("item").over(sequence_window),
            "offset": end_offset - col("size"),
            "end": end_offset,
        }
    )
    if num_pools in (1, size_stats.total):
        return assignments.select("item", "sequence_id", "offset")

    # Each pool leaves a partially filled sequence. Pack these recursively, treating each as a single item.
    assignments = written(assignments, "places")
    sequence_sizes = assignments.groupBy("pool", col("sequence_id").alias("item")).agg(
        F.max("end").cast("int").alias("size")
    )
    least_filled = (
        sequence_sizes.groupBy("pool")
        .agg(F.min(struct("size", "item")).alias("rest"))
        .select("rest.*")
    )
    merged = _assign_to_sequences(
        written(least_filled, "rests"), capacity, config
    ).toDF("sequence_id", "merged_id", "shift")
    return assignments.join(merged, "sequence_id", "left").selectExpr(
        "item",
        "coalesce(merged_id, sequence_id) AS sequence_id",
        "offset + coalesce(shift, 0) AS offset",
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and the ``segments`` locating each piece."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "segments"
            ),
        )
    )


def _evolve_packings(
    pools: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the lowest-cost ``packing`` across all islands for each ``pool`` of ``sizes``."""
    islands = pools.withColumn(
        "island", explode(sequence(lit(0), lit(config.islands - 1)))
    )
    messages = islands.withColumn("packings", array().cast("array<array<int>>"))
    for epoch in range(config.epochs):
        by_island = spread(messages, "pool", "island").groupBy("pool", "island")
        # Sort so that task retries are deterministic regardless of shuffle order.
        population = sort_array(flatten(collect_list("packings")))
        populations = by_island.agg(
            first("sizes").alias("sizes"), population.alias("packings")
        )
        messages = _run_epoch(populations, epoch, capacity, config)
    best = F.min(struct("cost", col("packings")[0].alias("packing")))
    return messages.groupBy("pool").agg(best["packing"].alias("packing"))


def _run_epoch(
    populations: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Evolve each island for one epoch, sending its new population to itself and its best packing to the next island."""

    def evolve_islands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pool, island_id, sizes, packings in zip(
                *batch.select(["pool", "island", "sizes", "packings"]).columns
            ):
                pool = pool.as_py()
                island_id = island_id.as_py()
                sizes = sizes.values.to_numpy()
                island = Island(
                    sizes.astype(np.int64),
                    capacity,
                    [config.seed, pool, island_id, epoch],
                )
                population = [
                    packing.values.to_numpy().astype(np.int64)
                    for packing in packings.values
                ]
                population = population or island.founders(config.population)
                population = island.evolve(
                    population, config.population, config.children
                )
                cost, population = island.cost(population[0]), [
                    packing.astype(np.int32) for packing in population
                ]
                target_islands = [island_id, (island_id + 1) % config.islands]
                columns = [
                    [pool] * 2,
                    target_islands,
                    [sizes] * 2,
                    [population, population[:1]],
                    [cost] * 2,
                ]
                yield pa.record_batch(columns, schema=_MESSAGE_SCHEMA)

    return populations.mapInArrow(evolve_islands, from_arrow_schema(_MESSAGE_SCHEMA))
