"""Repair conversation structure with minimum-cost edits: keep, delete or insert a turn, or change its role.

Spark sorts the turns, detects faults and rebuilds the texts; Python receives only one small integer per turn. Long
conversations are split into blocks. Each block is summarized by its cost between every pair of grammar states, one
short pass over those summaries selects the boundary states, and the blocks are then repaired in parallel.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
)

from tickloom.functions.columns import first_matching_label, alias_columns, translate
from tickloom.llm.batches import (
    from_bytes,
    make_list_array,
    offsets_of,
    spans,
    make_struct_array,
)
from tickloom.llm.edit_paths import (
    CONDITIONS,
    SOUND,
    TRUNCATED,
    UNUSABLE,
    EditTransitions,
    EditCosts,
    EditPaths,
    RoleGrammar,
)
from tickloom.llm.groups import with_group_totals
from tickloom.llm.rows import explode_copies, sanitize_text
from tickloom.operators.skew import get_task_count
from tickloom.sources.scratch import materialize_with_stats, written

FAULTS = {"blank": UNUSABLE, "duplicate": UNUSABLE, "truncated": TRUNCATED}
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = ".!?"

# Per-turn overhead in bytes, added to the size of the role and text. It also bounds the number of turns per block.
_TURN_BYTES = 256
_TURNS_PER_BATCH = 1 << 15
_REPORTS_PER_BATCH = 1_000

_TURN_SORT_COLUMNS = ("turn", "role", "text")


def repair_conversations(
    turns_df: DataFrame,
    grammar: RoleGrammar = RoleGrammar(),
    costs: EditCosts = EditCosts(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per ``conv_id`` and ``block``.

    A turn has at most one fault, the first that applies of: ``blank``; ``duplicate`` of an earlier role and text;
    ``truncated`` (no final period, question mark or exclamation mark). Blank and duplicate turns are always deleted.
    Blocks are numbered in ascending order. Each reports its fault counts, ``gaps`` in the turn numbers, ``illegal``
    adjacent role pairs and edit ``cost``. Its ``audit`` has one letter per edit (D, I, K, R); ties between equal-cost
    repairs of a conversation go to the lexicographically smallest audit. ``turns`` holds the repaired turns with
    their original numbers; an inserted turn has a null number and empty text.

    A null role or text is treated as empty, and rows with a null id form one conversation. Null turn numbers sort
    first, ties are ordered by role and text, and a repeated row counts as a duplicate. Texts are never truncated. Only
    conversations larger than ``block_bytes`` are split into blocks (``is_split``), which affects neither their counts
    nor their audit. Other columns are ignored, and empty input returns no rows.
    """
    conv_id = col("conv_id").cast("bigint")
    transitions = EditTransitions(grammar, costs)
    normalized_df = turns_df.select(
        conv_id,
        # Wrap the id in a struct to get a null-safe join key.
        struct(conv_id).alias("conversation"),
        col("turn").cast("bigint"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    ).withColumn(
        "weight", expr(f"{_TURN_BYTES}L + octet_length(role) + octet_length(text)")
    )
    sizes_df = normalized_df.groupBy("conversation").agg(F.sum("weight").alias("size"))
    long_df = materialize_with_stats(sizes_df.filter(col("size") > block_bytes))
    if long_df.isEmpty():
        return _repair_blocks(
            _build_single_blocks(normalized_df, grammar), grammar, transitions
        )
    short_df, long_df = (
        normalized_df.join(long_df, "conversation", how)
        for how in ("left_anti", "left_semi")
    )
    blocks_df = _build_single_blocks(short_df, grammar).unionByName(
        _with_boundary_states(
            _split_into_blocks(long_df, grammar, block_bytes), grammar, transitions
        )
    )
    return _repair_blocks(blocks_df, grammar, transitions)


def explode_repaired_turns(blocks_df: DataFrame) -> DataFrame:
    """Explode `repair_conversations` output into one row per turn, renumbered from 0, with its ``old_turn``."""
    turn_offset = F.sum(size("turns")).over(
        Window.partitionBy("conv_id").orderBy("block")
    ) - size("turns")
    keyed_df = blocks_df.withColumn("key", struct("conv_id", "block"))
    with_offsets_df = keyed_df.join(
        keyed_df.select("key", turn_offset.alias("before")), "key"
    )
    return with_offsets_df.select("conv_id", "before", posexplode("turns")).selectExpr(
        "conv_id",
        "before + pos AS turn",
        "col.role",
        "col.text",
        "col.turn AS old_turn",
    )


def build_repair_report(
    blocks_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Report each repaired conversation's counts, full ``audit`` and the SHA-256 of its ``role:text`` lines.

    ``blocks_df`` is the output of `repair_conversations`. The digest depends on byte order, so blocks are hashed
    sequentially. A ``conv_id`` that is in ``expected_df`` but has no turns is reported with zero counts, an empty
    audit and the digest of empty input.
    """
    lines_sql = "if(size(turns) > 0, binary(array_join(transform(turns, t -> concat(t.role, ':', t.text)), '\\n')), NULL)"
    lines_df = blocks_df.selectExpr(
        "conv_id", "block", "is_split", *COUNT_COLUMNS, "audit", f"{lines_sql} AS lines"
    )
    sorted_split_df = (
        lines_df.filter("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "block")
    )
    schema = f"conv_id bigint, {' bigint, '.join(COUNT_COLUMNS)} bigint, audit string, repaired_sha256 string"
    reports_df = (
        lines_df.filter("NOT is_split")
        .union(sorted_split_df)
        .mapInArrow(_build_report_batches, schema)
    )
    if expected_df is None:
        return reports_df
    join_key = struct(col("conv_id").cast("bigint").alias("conv_id")).alias("key")
    joined_df = reports_df.select(join_key, *reports_df.columns[1:]).join(
        expected_df.select(join_key).distinct(), "key", "full"
    )
    defaults = {
        **dict.fromkeys(COUNT_COLUMNS, 0),
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return joined_df.select("key.conv_id", *defaults).fillna(defaults)


def _build_report_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    int_fields = dict.fromkeys(("conv_id", *COUNT_COLUMNS), pa.int64())
    schema = pa.schema(
        {**int_fields, "audit": pa.string(), "repaired_sha256": pa.string()}
    )
    reports = []
    for conv_id, blocks in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    ):
        totals, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for block in blocks:
            totals = {name: total + block[name] for name, total in totals.items()}
            audits.append(block["audit"])
            if block["lines"] is not None:
                digest.update(separator + block["lines"])
                separator = b"\n"
        reports.append(
            {
                "conv_id": conv_id,
                **totals,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
        )
        if len(reports) == _REPORTS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(reports, schema)
            reports = []
    yield pa.RecordBatch.from_pylist(reports, schema)


def _collect_block_rows(turns_df: DataFrame, grammar: RoleGrammar) -> DataFrame:
    """Collect each ``block``'s sorted ``rows`` with their faults. ``seen`` marks a repeat of a prior role and text."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = first_matching_label(
        dict(
            zip(
                FAULTS, (last_char == "", col("seen"), ~last_char.isin(*_SENTENCE_ENDS))
            )
        )
    )
    role_index = array_position(lit(grammar.initials), substring("role", 1, 1)).cast(
        "int"
    )
    kind = len(CONDITIONS) * role_index + coalesce(
        translate("fault", FAULTS), lit(SOUND)
    )
    sorted_rows = sort_array(
        collect_list(struct(*_TURN_SORT_COLUMNS, "seen", "fault", kind.alias("kind")))
    )
    return (
        turns_df.withColumn("fault", fault)
        .groupBy("conv_id", "conversation", "block")
        .agg(sorted_rows.alias("rows"))
    )


def _build_single_blocks(turns_df: DataFrame, grammar: RoleGrammar) -> DataFrame:
    """Build one block per conversation. All steps share a single shuffle."""
    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
        > 1
    )
    blocks_df = _collect_block_rows(
        turns_df.repartition("conv_id").withColumns(
            {"seen": is_duplicate, "block": expr("0L")}
        ),
        grammar,
    )
    previous_turn = lit(None).cast("struct<turn: bigint, initial: string>")
    boundary_cols = {
        "is_split": lit(False),
        "before": previous_turn,
        "entry": lit(0),
        "exit": lit(grammar.end),
    }
    return blocks_df.withColumns(boundary_cols)


def _split_into_blocks(
    turns_df: DataFrame, grammar: RoleGrammar, block_bytes: int
) -> DataFrame:
    """Split long conversations into materialized blocks, regardless of turn numbering or the number of duplicates."""
    distinct_df = turns_df.groupBy(*turns_df.columns).agg(
        count("*").alias("copies"), F.sum("weight").alias("total")
    )
    distinct_df = distinct_df.withColumn(
        "saying", struct("conv_id", "role", sha2("text", 256))
    )
    distinct_df = with_group_totals(
        distinct_df, "saying", ["turn"], {"first": (F.min, struct("turn"))}
    )
    # Spark collects a sample of the keys to find the range boundaries, so include only enough text to break ties.
    range_keys = "conversation", "turn", "role", substring("text", 1, 64)
    partitioned_df = distinct_df.drop("saying").repartitionByRange(
        get_task_count(turns_df.sparkSession), *range_keys
    )
    partitioned_df = written(
        partitioned_df.withColumn("range", spark_partition_id().cast("bigint")), "turns"
    )

    end_offset = F.sum("total").over(
        Window.partitionBy("conversation", "range").orderBy(*_TURN_SORT_COLUMNS)
    )
    assigned_df = explode_copies(
        partitioned_df.withColumn("end", end_offset)
    ).withColumns(
        {
            "block": expr(
                f"shiftleft(range, 32) + (end - total + copy * weight) DIV {block_bytes}"
            ),
            "seen": expr("NOT (is_first AND turn <=> first.turn)"),
        }
    )
    return written(
        _collect_block_rows(assigned_df.repartition("conversation", "block"), grammar),
        "blocks",
    )


def _with_boundary_states(
    blocks_df: DataFrame, grammar: RoleGrammar, transitions: EditTransitions
) -> DataFrame:
    """Add the turn ``before`` each block, and the block's ``entry`` and ``exit`` states in the optimal repair."""
    exits = np.arange(grammar.end + 1)

    @arrow_udf("cost array<double>, rank array<bigint>")
    def summarize_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for kinds in (block.values.to_numpy() for batch in batches for block in batch):
            paths = EditPaths(
                transitions,
                np.tile(kinds, len(exits)),
                np.full(len(exits), len(kinds)),
                exits,
            )
            yield make_struct_array(
                cost=[paths.cost[paths.starts].ravel()],
                rank=[paths.rank[paths.starts].ravel()],
            )

    def assign_states(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("block").combine_chunks()
        shape = len(summaries), len(exits), grammar.end
        cost, rank = (
            summaries[name].chunk(0).flatten().to_numpy().reshape(shape)
            for name in ("cost", "rank")
        )
        states = np.array(_find_boundary_states(cost, rank), np.int32)
        result = summaries.select(["conversation", "block", "last"])
        return result.append_column("entry", [states[:-1]]).append_column(
            "exit", [states[1:]]
        )

    last_turn = expr(
        "struct(element_at(rows.turn, -1) AS turn, left(element_at(rows.role, -1), 1) AS initial) AS last"
    )
    summaries_df = blocks_df.select(
        "conversation",
        "block",
        last_turn,
        summarize_blocks("rows.kind").alias("crossings"),
    )
    schema = summaries_df.selectExpr(
        "conversation", "block", "last", "int(NULL) AS entry", "int(NULL) AS exit"
    ).schema
    summaries_df = summaries_df.select("conversation", "block", "last", "crossings.*")
    boundaries_df = summaries_df.groupBy("conversation").applyInArrow(
        assign_states, schema.toNullable()
    )
    previous_turn = lag("last").over(
        Window.partitionBy("conversation").orderBy("block")
    )
    boundaries_df = boundaries_df.withColumn("before", previous_turn).drop("last")
    return blocks_df.join(boundaries_df, ["conversation", "block"]).withColumn(
        "is_split", lit(True)
    )


def _find_boundary_states(cost: np.ndarray, rank: np.ndarray) -> list[int]:
    """Return each block's entry state and the final exit state, from costs and audit ranks by (block, exit, entry).

    No audit of an inner block is a prefix of another, so full audits can be compared block by block.
    """
    states = np.arange(cost.shape[2])
    suffix_cost = cost[-1, -1]
    suffix_rank = rank[-1, -1]
    backpointers = []
    for block_costs, block_ranks in zip(cost[:-1, :-1][::-1], rank[:-1, :-1][::-1]):
        totals = block_costs + suffix_cost[:, None]
        audit_ranks = block_ranks * (suffix_rank.max() + 1) + suffix_rank[:, None]
        backpointers.append(best := np.lexsort((audit_ranks, totals), axis=0)[0])
        suffix_cost = totals[best, states]
        suffix_rank = np.unique(audit_ranks[best, states], return_inverse=True)[1]
    path = [0]
    for best in reversed(backpointers):
        path.append(best[path[-1]])
    return [*path, len(states)]


def _min_cost_edits(transitions: EditTransitions) -> Column:
    """Compute a block's ``cost`` and ``audit``, plus the source row index and new role of each repaired turn."""
    roles = [role for _, role in transitions.edits]

    @arrow_udf("cost bigint, audit string, places array<int>, roles array<string>")
    def solve(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for kinds, entries, exits in batches:
            lengths, entries, exits = (
                array.to_numpy() for array in (kinds.value_lengths(), entries, exits)
            )
            for span in spans(lengths, _TURNS_PER_BATCH):
                paths = EditPaths(
                    transitions,
                    kinds[span].flatten().to_numpy(),
                    lengths[span],
                    exits[span],
                )
                block_ids, positions, edits = paths.least(entries[span])
                keep_mask = transitions.letters[edits] != ord("D")
                edit_offsets, turn_offsets = (
                    offsets_of(np.bincount(ids, minlength=len(paths.starts)))
                    for ids in (block_ids, block_ids[keep_mask])
                )
                yield make_struct_array(
                    cost=paths.cost[paths.starts, entries[span]].astype(np.int64),
                    audit=from_bytes(
                        transitions.letters[edits], edit_offsets, pa.string()
                    ),
                    places=make_list_array(
                        pa.array(
                            positions[keep_mask],
                            pa.int32(),
                            mask=~transitions.consumes[edits[keep_mask]],
                        ),
                        turn_offsets,
                    ),
                    roles=make_list_array(
                        pa.array(roles, pa.string()).take(edits[keep_mask]),
                        turn_offsets,
                    ),
                )

    return solve("rows.kind", "entry", "exit")


def _repair_blocks(
    blocks_df: DataFrame, grammar: RoleGrammar, transitions: EditTransitions
) -> DataFrame:
    blocks_df = blocks_df.withColumns(
        {
            "edits": _min_cost_edits(transitions),
            "numbers": expr(
                "array_distinct(array_compact(array_prepend(rows.turn, before.turn)))"
            ),
            "initials": expr("transform(rows.role, role -> left(role, 1))"),
        }
    )
    role_pairs = expr(
        "zip_with(array_prepend(initials, before.initial), initials, (one, next) -> concat(one, next))"
    )
    turn_sql = "struct(rows[at].turn, coalesce(role, rows[at].role) AS role, coalesce(rows[at].text, '') AS text)"
    columns = {
        "gaps": expr(
            "coalesce(array_max(numbers) - array_min(numbers) + 1 - size(numbers), 0)"
        ),
        **{
            fault: expr(f"bigint(size(filter(rows.fault, fault -> fault = '{fault}')))")
            for fault in FAULTS
        },
        "illegal": size(
            F.filter(role_pairs, lambda pair: ~pair.isin(grammar.legal_pairs))
        ).cast("bigint"),
        "cost": "edits.cost",
        "audit": "edits.audit",
        "turns": expr(f"zip_with(edits.places, edits.roles, (at, role) -> {turn_sql})"),
    }
    return blocks_df.select("conv_id", "block", "is_split", *alias_columns(columns))
