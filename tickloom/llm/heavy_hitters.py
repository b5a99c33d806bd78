"""Exact top-k items by weight for each language, without shuffling the long tail.

Each task aggregates one batch of items at a time and emits only the top items, along with a ``cutoff`` that no omitted
item exceeds. The sum of an item's emitted weights is a lower bound on its total, and adding the cutoffs of the batches
that omitted it gives an upper bound. Usually the bounds coincide for the top items and rule out the rest. Otherwise
the language is rescanned for the remaining candidates (based on Cao and Wang, "Efficient Top-K Query Calculation in
Distributed Networks", 2004).
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, desc, expr, lit, row_number

from tickloom.llm.batches import find_run_starts, sum_by_key
from tickloom.sources.scratch import materialize_with_stats, written

# Maps input batches to batches of ``lang``, ``kind``, ``item`` and a positive ``weight``, all non-null.
WeightFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_GROUP = ["lang", "kind"]
_KEY = ["lang", "kind", "item"]
_WEIGHTS_SCHEMA = "lang string, kind string, item string, weight bigint"

_ROWS_PER_BATCH = 1 << 18

# Broadcast the items to recount if they fit within this size. Larger sets are filtered by the join alone.
_BROADCAST_BYTES = 4 << 20


def find_heavy_hitters(
    df: DataFrame,
    weight_fn: WeightFunction,
    top_k_by_kind: Mapping[str, int],
    summary_size: int,
) -> DataFrame:
    """Return the top ``item`` values per ``lang`` and ``kind``, with their total ``weight`` and ``rank``.

    ``top_k_by_kind`` gives the number of items to return for each kind. Ranks start at 1, and ties are broken
    alphabetically. ``df`` must have the ``lang`` column that ``weight_fn`` passes through, and may be rescanned. Each
    batch emits up to ``summary_size`` items per kind, or the largest k if that is greater; this does not affect results.
    """
    max_k = max(top_k_by_kind.values())
    k_lookup = create_map(
        *(lit(part) for entry in top_k_by_kind.items() for part in entry)
    )

    def select_top_k(totals: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*_GROUP).orderBy(desc("weight"), "item")
        )
        # A constant limit lets Spark keep only each task's top rows before the shuffle.
        ranked = totals.select(*_KEY, "weight", rank.alias("rank")).filter(
            col("rank") <= max_k
        )
        return ranked.filter(col("rank") <= k_lookup[col("kind")])

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return sum_by_key(
            weight_fn(batches),
            _KEY,
            _ROWS_PER_BATCH,
            partial(_summarize_top_items, most=max(summary_size, max_k)),
        )

    sum_exprs = [F.sum(name).alias(name) for name in ("weight", "cutoff", "slack")]
    summaries = (
        df.mapInArrow(
            summarize_partition, f"{_WEIGHTS_SCHEMA}, cutoff bigint, slack bigint"
        )
        .groupBy(*_KEY)
        .agg(*sum_exprs)
    )
    summaries = written(summaries, "reports")

    # `bar` is the weight an item needs to enter the top k, and `slack` is the maximum undercount of any total.
    thresholds = (
        select_top_k(summaries).groupBy(*_GROUP).agg(F.min("weight").alias("bar"))
    )
    bounds = materialize_with_stats(
        summaries.groupBy(*_GROUP)
        .agg(F.sum("slack").alias("slack"))
        .filter("slack > 0")
        .join(thresholds, _GROUP)
    )
    candidates = (
        summaries.drop("slack")
        .join(bounds, _GROUP)
        .filter("weight + slack - cutoff >= bar")
    )
    unresolved_items = candidates.filter("slack > cutoff OR slack >= bar")
    if unresolved_items.isEmpty():
        return select_top_k(summaries)

    # In a group with a flat distribution, even an item that no batch emitted could be in the top k, so recount all.
    unresolved_groups = materialize_with_stats(
        bounds.join(unresolved_items, _GROUP, "left_semi")
    )
    groups_to_recount = unresolved_groups.filter("slack >= bar").select(*_GROUP)
    items_to_recount = (
        candidates.filter("slack < bar")
        .join(unresolved_groups, _GROUP, "left_semi")
        .select(*_KEY)
    )
    weights = _recompute_partial_totals(
        df, weight_fn, materialize_with_stats(groups_to_recount)
    ).union(
        _recompute_partial_totals(
            df, weight_fn, materialize_with_stats(items_to_recount)
        )
    )
    recounted = weights.groupBy(*_KEY).agg(F.sum("weight").alias("weight"))
    return select_top_k(
        summaries.join(unresolved_groups, _GROUP, "left_anti")
        .select(*recounted.columns)
        .union(recounted)
    )


def _recompute_partial_totals(
    df: DataFrame, weight_fn: WeightFunction, target_keys: DataFrame
) -> DataFrame:
    """Return partial totals for the groups in ``target_keys``, or only for its items if it has an ``item`` column."""
    broadcast_items, size_in_bytes = None, expr("nvl(sum(octet_length(item) + 4), 0)")
    if (
        "item" in target_keys.columns
        and target_keys.agg(size_in_bytes).first()[0] <= _BROADCAST_BYTES
    ):
        broadcast_items = df.sparkSession.sparkContext.broadcast(
            target_keys.select("item").toArrow()["item"].unique()
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filtered_batches = (
            (
                batch.filter(pc.is_in(batch["item"], broadcast_items.value))
                if broadcast_items
                else batch
            )
            for batch in weight_fn(batches)
        )
        return sum_by_key(filter(len, filtered_batches), _KEY, _ROWS_PER_BATCH)

    weights = df.join(target_keys, "lang", "left_semi").mapInArrow(
        aggregate_partition, _WEIGHTS_SCHEMA
    )
    return weights.join(target_keys, target_keys.columns, "left_semi")


def _summarize_top_items(lot: pa.Table, most: int) -> pa.Table:
    """Return each group's top ``most`` items with the group's ``cutoff``, which its first row also has as ``slack``."""
    lang_codes, kind_codes = (
        lot[name].combine_chunks().dictionary_encode().indices.to_numpy()
        for name in _GROUP
    )
    weights = lot["weight"].to_numpy()
    order = np.lexsort((-weights, kind_codes, lang_codes))
    group_starts = find_run_starts(
        (lang_codes.astype(np.int64) << 32 | kind_codes)[order]
    )
    group_sizes = np.diff(group_starts, append=len(order))
    ranks = np.arange(len(order)) - group_starts.repeat(group_sizes)
    cutoffs = np.add.reduceat(weights[order] * (ranks == most), group_starts).repeat(
        group_sizes
    )
    is_top = ranks < most
    top_items = lot.take(order[is_top]).append_column(
        "cutoff", pa.array(cutoffs[is_top])
    )
    return top_items.append_column(
        "slack", pa.array(cutoffs[is_top] * (ranks[is_top] == 0))
    )
