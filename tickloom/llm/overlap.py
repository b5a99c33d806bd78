"""Jaccard similarity filters for shingle sets: an exact test within a block, and an upper bound for large groups.

Both rely on the same property: a shingle that appears in no other candidate contributes to all of a set's unions
and none of its intersections.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from tickloom.llm.batches import offsets_of
from tickloom.llm.components import PairPredicate
from tickloom.sources.scratch import written


def may_link(members: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the ``members`` that could reach ``threshold_pct`` with a member of the same ``group`` but another ``label``.

    ``sets`` contains each ``node`` with its ``label``, shingles (``payload``) and shingle count (``size``), and is
    scanned twice. An intersection is at most the number of shingles a set shares with other labels. A union is at
    least the set's size plus the group's minimum unshared shingle count. The filter has no false negatives, and it
    prunes texts that only share a common passage in linear time, regardless of how many there are.
    """
    exploded = sets.select("node", "label", "size", explode("payload").alias("shingle"))
    shingle_stats = exploded.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("several")
    )
    shared_shingles = written(
        shingle_stats.filter("several").select("shingle"), "common"
    )
    overlaps = (
        exploded.join(shared_shingles, "shingle", "left_semi")
        .groupBy("node", "size")
        .agg(count("*").alias("shared"))
    )
    member_overlaps = members.join(written(overlaps, "overlaps"), "node")
    min_unshared = member_overlaps.groupBy("group").agg(
        F.min(col("size") - col("shared")).alias("unshared")
    )
    is_candidate = 100 * col("shared") >= threshold_pct * (
        col("size") + col("unshared")
    )
    return (
        member_overlaps.join(written(min_unshared, "groups"), "group")
        .filter(is_candidate)
        .select(*members.columns)
        .distinct()
    )


def make_jaccard_predicate(sets: pa.Array, threshold_pct: int) -> PairPredicate:
    """Return an exact predicate for ``100 * intersection >= threshold_pct * union`` over the sets in one block."""
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    shingle_ids = sets.flatten().dictionary_encode().indices.to_numpy()
    doc_freqs = np.bincount(shingle_ids)
    # Drop shingles unique to one set, as they cannot intersect. The remaining count bounds that set's intersections.
    is_shared = doc_freqs[shingle_ids] > 1
    offsets = offsets_of(is_shared)[offsets_of(sizes)]
    shingle_ids, shared_counts = shingle_ids[is_shared], np.diff(offsets)
    in_query = np.zeros(len(doc_freqs), bool)

    def is_similar(query: int, others: np.ndarray) -> np.ndarray:
        min_overlap = -(
            -threshold_pct * (sizes[query] + sizes[others]) // (100 + threshold_pct)
        )
        mask = np.minimum(shared_counts[query], shared_counts[others]) >= min_overlap
        if mask.any():
            candidates = others[mask]
            query_shingles = shingle_ids[offsets[query] : offsets[query + 1]]
            starts = offsets_of(shared_counts[candidates])
            positions = np.arange(starts[-1]) + np.repeat(
                offsets[candidates] - starts[:-1], shared_counts[candidates]
            )
            in_query[query_shingles] = True
            mask[mask] = (
                np.add.reduceat(
                    in_query[shingle_ids[positions]], starts[:-1], dtype=np.int64
                )
                >= min_overlap[mask]
            )
            in_query[query_shingles] = False
        return mask

    return is_similar
