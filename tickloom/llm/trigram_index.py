"""An inverted index from trigrams to texts, partitioned by document.

Each segment of a few megabytes has its own posting lists. As a result, posting lists do not grow with the corpus
even for common trigrams, building the index needs no shuffle, and segments are queried in parallel.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    collect_list,
    explode,
    expr,
    map_from_entries,
    struct,
)

from tickloom.llm.batches import (
    get_bytes_and_offsets,
    make_list_array,
    find_run_starts,
    tally,
    split_batches_by_bytes,
)
from tickloom.llm.rows import sanitize_text
from tickloom.llm.trigram_queries import TrigramQuery

NUM_TRIGRAMS = 1 << 24

# Trigrams are extracted in windows of this many bytes, regardless of text length.
_WINDOW_SIZE = 1 << 18
_SCHEMA = "segment bigint, trigram int, doc_ids array<bigint>"


class Postings:
    """The index of one segment. The optional Boolean ``trigram_mask`` limits it to the trigrams of known queries."""

    def __init__(self, texts: pa.Array, trigram_mask: np.ndarray | None = None):
        (data, offsets), pairs = get_bytes_and_offsets(pc.ascii_lower(texts)), [
            np.zeros(0, np.int64)
        ]
        for start in range(0, len(data) - 2, _WINDOW_SIZE):
            window = data[start : start + _WINDOW_SIZE + 2].astype(np.int32)
            trigrams = window[:-2] << 16 | window[1:-1] << 8 | window[2:]
            positions = (
                np.arange(len(trigrams))
                if trigram_mask is None
                else np.flatnonzero(trigram_mask.take(trigrams))
            )
            rows = np.searchsorted(offsets, start + positions, "right") - 1
            within_text = start + positions + 3 <= offsets[rows + 1]
            pairs.append(
                tally((trigrams[positions].astype(np.int64) << 32 | rows)[within_text])[
                    0
                ]
            )
        sorted_pairs = tally(np.concatenate(pairs))[0]
        self.trigrams = sorted_pairs >> 32
        self.rows = sorted_pairs & 0xFFFFFFFF

    def rows_with(self, trigram: int) -> np.ndarray:
        return self.rows[slice(*np.searchsorted(self.trigrams, [trigram, trigram + 1]))]

    def candidates(self, query: TrigramQuery) -> np.ndarray:
        """Return the indices of the rows that satisfy ``query``, in ascending order."""
        return query.evaluate(self.rows_with, np.intersect1d, np.union1d)


@dataclass(frozen=True)
class TrigramIndex:
    """Posting lists for all trigrams, stored as a Parquet table so later queries can run without reading the texts."""

    spark: SparkSession
    path: str

    @classmethod
    def write(cls, docs: DataFrame, path: str) -> "TrigramIndex":
        """Index each full text and write the result to a new directory. Null and empty texts have no trigrams."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment, batch in enumerate(
                split_batches_by_bytes(batches), TaskContext.get().partitionId() << 32
            ):
                postings = Postings(batch["text"])
                starts = find_run_starts(postings.trigrams)
                yield pa.record_batch(
                    {
                        "segment": np.full(len(starts), segment),
                        "trigram": postings.trigrams[starts].astype(np.int32),
                        "doc_ids": make_list_array(
                            batch["doc_id"].take(postings.rows),
                            np.append(starts, len(postings.rows)),
                        ),
                    }
                )

        texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        # Sort by trigram so that queries can use the Parquet page indexes to skip irrelevant pages.
        texts.mapInArrow(index_partition, _SCHEMA).sortWithinPartitions(
            "trigram", "segment"
        ).write.parquet(path)
        return cls(docs.sparkSession, path)

    def candidates(self, query: TrigramQuery) -> DataFrame:
        """Return the distinct ``doc_id`` values that satisfy ``query``. Texts sharing an id may satisfy it jointly."""
        query_postings = (
            self.spark.read.schema(_SCHEMA)
            .parquet(self.path)
            .filter(col("trigram").isin(query.trigrams))
        )
        postings_map = map_from_entries(
            collect_list(struct("trigram", "doc_ids"))
        ).alias("postings")
        matching_ids = query.evaluate(
            lambda trigram: expr(f"nvl(postings[{trigram}], array())"),
            array_intersect,
            array_union,
        )
        return (
            query_postings.groupBy("segment")
            .agg(postings_map)
            .select(explode(matching_ids).alias("doc_id"))
            .distinct()
        )
