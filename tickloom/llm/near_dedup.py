"""Near-duplicate detection using b-bit MinHash signatures, a multi-index Hamming join and exact verification."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, least, lit
from pyspark.sql.types import StructType

from tickloom.llm.batches import make_list_array, split_batches_by_bytes
from tickloom.llm.components import components_within_groups
from tickloom.llm.groups import with_group_totals
from tickloom.llm.hamming import MultiIndex
from tickloom.llm.minhash import (
    compute_minhashes,
    compute_set_digests,
    compute_shingle_sets,
)
from tickloom.llm.overlap import make_jaccard_predicate, may_link
from tickloom.llm.rows import filter_kept_rows, explode_copies, row_key, sanitize_text
from tickloom.operators.skew import spread
from tickloom.sources.scratch import written

# When sizing blocks, a set of up to this many shingles counts as one member and a larger set counts as several.
_SHINGLES_PER_MEMBER = 1024


def find_near_duplicates(
    docs: DataFrame,
    threshold_pct: int = 75,
    shingle_size: int = 5,
    index: MultiIndex = MultiIndex(),
    block_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each input row.

    Two documents match if their sets of ``shingle_size``-word shingles have a Jaccard similarity of at least
    ``threshold_pct`` percent. ``component_id`` is the smallest id in the connected component of matches, and that
    document is kept.

    Identical sets are deduplicated first. The Hamming join then collects signatures within the index's radius into
    candidate groups, where matches are verified on the full sets of 64-bit shingle hashes. With the defaults, the
    false negative rate is 1 in 5,000 at similarity 0.75 and 1 in 2 million at 0.8; a lower ``threshold_pct`` needs an
    index with a wider radius. Each task compares about ``2 * block_size`` documents at a time. When a common passage
    puts thousands of texts in one group, `may_link` first prunes those with too little overlap to match any other.

    A text with fewer than ``shingle_size`` words yields one shingle, and long texts are never truncated. Rows with a
    null or blank text or a null id match nothing and are kept. Only one copy of a duplicate row is kept. Different
    texts with the same smallest id are treated as matching, and each is kept if that id is. Other columns are
    ignored, and empty input returns no rows.
    """
    sketches = written(_compute_sketches(docs, shingle_size, index), "sketches")
    rows = sketches.groupBy("row_key", "doc_id", "n_shingles", "digest").agg(
        count("*").alias("copies")
    )
    is_eligible = expr("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = (
        sketches.filter(is_eligible)
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("node"))
    )
    components = _cluster_shingle_sets(
        docs, written(sets, "sets"), threshold_pct, shingle_size, index, block_size
    )

    nodes = with_group_totals(
        rows.filter(is_eligible), "digest", ["doc_id"], {"node": (F.min, "doc_id")}
    )
    labelled = nodes.join(components, "node", "left").unionByName(
        rows.filter(~is_eligible), allowMissingColumns=True
    )
    return (
        explode_copies(labelled)
        .withColumn("component_id", coalesce("component", "node", "doc_id"))
        .selectExpr(
            "doc_id",
            "n_shingles",
            "component_id",
            "doc_id <=> component_id AND is_first AS kept",
            "row_key",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, threshold_pct: int = 75, shingle_size: int = 5
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their original columns."""
    return filter_kept_rows(
        docs, find_near_duplicates(docs, threshold_pct, shingle_size)
    )


def _compute_sketches(
    docs: DataFrame, shingle_size: int, index: MultiIndex
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingles, offsets = compute_shingle_sets(batch["text"], shingle_size)
            chunks = index.pack(compute_minhashes(shingles, offsets, index.symbols))
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": compute_set_digests(shingles, offsets),
                    "signature": make_list_array(
                        chunks.ravel(), np.arange(len(batch) + 1) * index.chunks
                    ),
                }
            )

    texts = docs.select(
        row_key().alias("row_key"),
        col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
    )
    schema = "row_key binary, doc_id bigint, n_shingles bigint, digest binary, signature array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _cluster_shingle_sets(
    docs: DataFrame,
    sets: DataFrame,
    threshold_pct: int,
    shingle_size: int,
    index: MultiIndex,
    block_size: int,
) -> DataFrame:
    """Find the connected components of distinct ``sets``: group candidates by signature, then verify each group."""

    def get_node_labels(members: DataFrame) -> DataFrame:
        return members.select("node", "label").distinct()

    def prune_buckets(members: DataFrame) -> DataFrame:
        return may_link(
            members,
            written(
                _with_shingle_sets(get_node_labels(members), docs, shingle_size),
                "shingles",
            ),
            threshold_pct,
        )

    candidates = index.neighbourhoods(
        sets, block_size, prune_buckets
    ).withColumnRenamed("component", "group")
    shingles = _with_shingle_sets(candidates, docs, shingle_size).join(
        sets, ["node", "digest"], "left_semi"
    )
    shingles = written(shingles, "shingles")
    load = least(ceil(col("size") / _SHINGLES_PER_MEMBER) / block_size, lit(0.5))
    return components_within_groups(
        shingles.select("group", "node", load.alias("load")),
        shingles.select("node", "payload"),
        lambda block: make_jaccard_predicate(block, threshold_pct),
        sieve=lambda members: may_link(
            members, shingles.join(get_node_labels(members), "node"), threshold_pct
        ),
    )


def _with_shingle_sets(
    nodes: DataFrame, docs: DataFrame, shingle_size: int
) -> DataFrame:
    """Add shingle sets to ``nodes``. Sets are larger than their texts, so they are recomputed only where needed."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingles, offsets = compute_shingle_sets(batch["text"], shingle_size)
            yield (
                batch.drop_columns("text")
                .append_column("digest", compute_set_digests(shingles, offsets))
                .append_column("size", pa.array(np.diff(offsets)))
                .append_column(
                    "payload", make_list_array(shingles.view(np.int64), offsets)
                )
            )

    texts = nodes.join(
        docs.select(col("doc_id").cast("bigint").alias("node"), "text"), "node"
    )
    texts = spread(
        texts.select(*nodes.columns, sanitize_text().alias("text")).distinct(), "node"
    )
    shingle_schema = StructType.fromDDL(
        "digest binary, size bigint, payload array<bigint>"
    )
    return texts.mapInArrow(
        shingle_batches, StructType([*nodes.schema, *shingle_schema])
    )
