"""Multi-index search for signatures within a Hamming distance.

Split two signatures into ``chunks`` parts. If every part differed in more than ``chunk_errors`` symbols, the total
distance would be at least ``chunks * (chunk_errors + 1)``. Closer signatures therefore match on some chunk once the
right ``chunk_errors`` symbols are masked, and enumerating the masks turns the search into an equi-join
(Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit, posexplode

from tickloom.llm.components import (
    PairPredicate,
    CandidateFilter,
    components_within_groups,
)
from tickloom.operators.skew import spread
from tickloom.sources.scratch import written


@dataclass(frozen=True)
class MultiIndex:
    """Signature layout: an array of ``chunks`` BIGINTs, each holding ``chunk_symbols`` symbols of ``bits`` bits.

    The defaults give 120 symbols and find all pairs within a Hamming distance of 47.
    """

    chunks: int = 24
    chunk_symbols: int = 5
    chunk_errors: int = 1
    bits: int = 12

    def __post_init__(self) -> None:
        if (
            min(self.chunks, self.bits) < 1
            or not 0 <= self.chunk_errors < self.chunk_symbols
        ):
            raise ValueError(
                "chunks and bits must be positive, and a chunk must have more symbols than errors"
            )
        if self.chunk_symbols * self.bits > 63:
            raise ValueError("a chunk must fit into 63 bits")

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def pack(self, values: np.ndarray) -> np.ndarray:
        """Pack the low-order bits of each row's ``symbols`` values into a row of chunks."""
        symbols = (
            values.astype(np.int64).reshape(-1, self.chunks, self.chunk_symbols)
            & (1 << self.bits) - 1
        )
        return (symbols << self.bits * np.arange(self.chunk_symbols)).sum(axis=2)

    def keys(self, signatures: DataFrame) -> DataFrame:
        """Return ``node`` and ``group``, with one bucket key per chunk and combination of masked symbols."""
        symbol_mask = (1 << self.bits) - 1
        position_combinations = combinations(
            range(self.chunk_symbols), self.chunk_errors
        )
        masks = [
            lit(~sum(symbol_mask << self.bits * pos for pos in positions)).cast(
                "bigint"
            )
            for positions in position_combinations
        ]
        return (
            signatures.select("node", posexplode("signature").alias("place", "chunk"))
            .withColumn("mask", explode(array(*masks)))
            .selectExpr("node", "xxhash64(place, mask, chunk & mask) AS group")
        )

    def matcher(self, signatures: pa.Array) -> PairPredicate:
        """Return a predicate that tests whether signatures are within ``radius`` of each other."""
        chunks = signatures.flatten().to_numpy()[:, None]
        symbol_mask = (1 << self.bits) - 1
        symbols = (
            chunks >> self.bits * np.arange(self.chunk_symbols) & symbol_mask
        ).reshape(-1, self.symbols)
        # With one narrow-dtype row per position, comparing against all signatures is faster than selecting a subset.
        symbols_by_position = symbols.T.astype(
            np.min_scalar_type(symbol_mask), order="C"
        )
        distance_dtype = np.min_scalar_type(self.symbols)

        def is_within_radius(
            query_index: int, candidate_indices: np.ndarray
        ) -> np.ndarray:
            mismatches = (
                symbols_by_position != symbols_by_position[:, query_index, None]
            ).view(np.uint8)
            return (
                mismatches.sum(axis=0, dtype=distance_dtype)[candidate_indices]
                <= self.radius
            )

        return is_within_radius

    def neighbourhoods(
        self,
        signatures: DataFrame,
        block_size: int = 1024,
        candidate_filter: CandidateFilter | None = None,
    ) -> DataFrame:
        """Return ``node`` and ``component``, such that any two nodes within ``radius`` share a connected component.

        This is a similarity self-join on a table of ``node`` and ``signature``, in a form that stays linear when many
        signatures are similar. Unmatched nodes are omitted. Keys are counted before the join, which drops the many
        singleton keys and lets adaptive query execution split the skewed ones. Callers that verify edges afterwards
        can pass a ``candidate_filter`` so that large buckets skip pairs that would be rejected anyway.
        """
        keys = self.keys(spread(signatures, "node"))
        shared_keys = written(
            keys.groupBy("group").count().filter("count > 1").select("group"), "keys"
        )
        bucket_members = written(
            keys.join(shared_keys, "group", "left_semi"), "buckets"
        ).withColumn("load", lit(1 / block_size))
        payloads = signatures.selectExpr("node", "signature AS payload")
        # One round is enough: similar signatures share many keys, and each key partitions them differently.
        return components_within_groups(
            bucket_members, payloads, self.matcher, deals=1, sieve=candidate_filter
        )
