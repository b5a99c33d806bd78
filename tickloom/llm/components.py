"""Connected components from an edge list, or from a pairwise predicate within groups too large to self-join."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    struct,
    xxhash64,
)

from tickloom.operators.skew import spread
from tickloom.sources.scratch import written

# A matcher takes a block's payloads and returns a predicate that compares one member with several others, by index.
PairPredicate = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[pa.Array], PairPredicate]

# Filters members with their current component ``label``. Must keep all that have an edge to another label in their group.
CandidateFilter = Callable[[DataFrame], DataFrame]

_ROWS_PER_FILE = 1 << 21


def _make_coalescing_writer(
    materialized_df: DataFrame,
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a coalescing wrapper around `written` for tables with a few numbers per row of ``materialized_df``.

    Shuffle partitions are sized for text data, so they are coalesced as far as the row count allows while keeping
    all cores busy.
    """
    n_files = max(
        materialized_df.sparkSession.sparkContext.defaultParallelism,
        materialized_df.count() // _ROWS_PER_FILE,
    )
    return lambda df, label: written(df.coalesce(n_files), label)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, the smallest reachable node, for every endpoint of the edges ``a``, ``b``.

    Each iteration attaches every node to its smallest neighbour's parent and moves its other edges to the parents
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). Path lengths halve per
    iteration and the edge count never grows. Minima are partially aggregated before the shuffle, and both sides of
    each join are plain tables, so adaptive query execution can split the skewed partitions of high-degree nodes.
    Self-loops and edges with a null endpoint are ignored.
    """

    def order_endpoints(a: str, b: str) -> list[Column]:
        return [greatest(a, b).alias("high"), least(a, b).alias("low")]

    edges = written(
        input_edges.filter("a <> b").select(*order_endpoints("a", "b")).distinct(),
        "links",
    )
    materialize = _make_coalescing_writer(edges)
    while True:
        parents = materialize(
            edges.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        joined = edges.join(parents, "high").join(
            parents.toDF("low", "above"), "low", "left"
        )
        rewired = joined.selectExpr(
            "if(low = parent, high, parent) AS a",
            "coalesce(above, low) AS b",
            "low <> parent OR above IS NOT NULL AS moved",
        )
        deduplicated = rewired.groupBy(*order_endpoints("a", "b")).agg(
            F.max("moved").alias("moved")
        )
        updated_edges = materialize(deduplicated, "links")
        edges = updated_edges.filter("high <> low").drop("moved")
        if updated_edges.filter("moved").isEmpty():
            roots = (
                edges.select("low")
                .distinct()
                .selectExpr("low AS node", "low AS component")
            )
            return materialize(
                edges.toDF("node", "component").union(roots), "components"
            )


def components_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    deals: int = 2,
    sieve: CandidateFilter | None = None,
) -> DataFrame:
    """Find connected components, joining nodes that share a group and whose payloads satisfy a symmetric predicate.

    ``members`` has BIGINT ``group`` and ``node`` columns, and ``load``, the fraction of a block the node occupies.
    ``payloads`` has ``node`` and ``payload``. Both are scanned several times. The output has the same format as
    `connected_components`; isolated nodes are omitted.

    Pairs are never materialized: each task searches a block and emits a spanning forest. A group larger than one block
    is first partitioned into random blocks, ``deals`` times, which merges large clusters of similar members in linear
    time. Then only the members outside its largest component are compared with every block of the group, so
    connectivity is preserved. That step is quadratic in the number of blocks those members fill, so if they fill
    more than one, the group is first filtered with ``sieve``.
    """
    materialize = _make_coalescing_writer(members)
    group_sizes = materialize(_get_distinct_group_sizes(members), "groups")
    replicated = members.join(group_sizes, "group").withColumn(
        "deal", explode(expr(f"sequence(1, least(blocks, {deals}))"))
    )
    initial_tiles = replicated.selectExpr(
        "node",
        "node AS label",
        "group",
        "deal AS row",
        "pmod(xxhash64(group, node, deal), blocks) AS column",
    )
    components = connected_components(
        _find_edges_in_tiles(initial_tiles, payloads, matcher)
    )

    multi_block_groups = group_sizes.filter("blocks > 1")
    if multi_block_groups.isEmpty():
        return components
    labelled = members.join(multi_block_groups, "group", "left_semi").join(
        components, "node", "left"
    )
    labelled = written(
        labelled.selectExpr(
            "group", "node", "load", "coalesce(component, node) AS label"
        ),
        "members",
    )
    block_plan = materialize(_plan_group_blocks(labelled), "groups")
    groups_to_filter = block_plan.filter("outside > 1")
    if sieve and not groups_to_filter.isEmpty():
        candidates = sieve(labelled.join(groups_to_filter, "group", "left_semi"))
        labelled = written(
            labelled.join(groups_to_filter, "group", "left_anti").unionByName(
                candidates
            ),
            "members",
        )
        block_plan = materialize(_plan_group_blocks(labelled), "groups")
    label_components = connected_components(
        _find_edges_in_tiles(
            _get_remaining_tiles(labelled, block_plan), payloads, matcher
        )
    )
    relabelled = components.join(
        label_components.toDF("component", "merged"), "component", "left"
    )
    merged_components = relabelled.selectExpr(
        "node", "coalesce(merged, component) AS component"
    ).union(label_components)
    return materialize(merged_components.distinct(), "components")


def _get_distinct_group_sizes(members: DataFrame) -> DataFrame:
    """Return the number of ``blocks`` per group, deduplicating groups with identical members."""
    group_stats = members.groupBy("group").agg(
        struct(
            count("*"), F.min("node"), F.sum(xxhash64("node").cast("decimal(19)"))
        ).alias("membership"),
        ceil(F.sum("load")).alias("blocks"),
    )
    distinct_groups = group_stats.groupBy("membership").agg(
        F.min("group").alias("group"), F.max("blocks").alias("blocks")
    )
    return distinct_groups.drop("membership")


def _plan_group_blocks(labelled: DataFrame) -> DataFrame:
    """Return each multi-label group's largest label, ``main``, and the block counts ``inside`` and ``outside`` it."""
    label_loads = labelled.groupBy("group", "label").agg(F.sum("load").alias("load"))
    block_plan = label_loads.groupBy("group").agg(
        F.max(struct("load", "label"))["label"].alias("main"),
        ceil(F.max("load")).alias("inside"),
        ceil(F.sum("load") - F.max("load")).alias("outside"),
    )
    return block_plan.filter("outside > 0")


def _get_remaining_tiles(labelled: DataFrame, block_plan: DataFrame) -> DataFrame:
    """Pair each block outside a group's main component with every later block. Outside blocks are numbered first."""
    block_expr = "if(label = main, outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside))"
    return (
        labelled.join(block_plan, "group")
        .withColumn("block", expr(block_expr))
        .withColumn(
            "other",
            explode(expr("sequence(0, outside - 1 + if(label = main, 0, inside))")),
        )
        .filter("other <> block")
        .selectExpr(
            "node",
            "label",
            "group",
            "least(block, other) AS row",
            "greatest(block, other) AS column",
        )
    )


def _find_edges_in_tiles(
    tiles: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return the edges of a spanning forest over the labels in each tile. A tile consists of one or two blocks."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = set()
            for tile in batch["members"]:
                labels, tile_payloads = tile.values.flatten()
                edges.update(
                    find_spanning_edges(labels.to_numpy(), matcher(tile_payloads))
                )
            endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
            yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    tile_keys = ["group", "row", "column"]
    grouped = spread(tiles.join(payloads, "node"), *tile_keys).groupBy(*tile_keys)
    tile_members = grouped.agg(
        collect_list(struct("label", "payload")).alias("members")
    ).select("members")
    return tile_members.mapInArrow(find_edges, "a bigint, b bigint")


def find_spanning_edges(
    labels: np.ndarray, predicate: PairPredicate
) -> Iterator[tuple[int, int]]:
    """Yield edges connecting each label to the smallest reachable one. Members sharing a label count as connected."""
    unvisited = np.argsort(labels, kind="stable")
    while len(unvisited) > 1:
        root = int(labels[unvisited[0]])
        has_root_label = labels[unvisited] == root
        frontier = unvisited[has_root_label].tolist()
        unvisited = unvisited[~has_root_label]
        while frontier and len(unvisited):
            matches = unvisited[predicate(frontier.pop(), unvisited)]
            if len(matches):
                yield from ((root, label) for label in labels[matches].tolist())
                is_reached = np.isin(labels[unvisited], labels[matches])
                frontier += unvisited[is_reached].tolist()
                unvisited = unvisited[~is_reached]
