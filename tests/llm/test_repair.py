"""Compare conversation repair with exhaustive search. All turns are synthetic."""

import hashlib
import random
import re
from itertools import groupby, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from tests.llm.corpus import CONFLICTING_COLUMNS, sort_rows
from tickloom.llm.edit_paths import EditCosts, RoleGrammar
from tickloom.llm.repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)

# An assistant turn is followed by a user turn, or by a tool turn and then a system turn. The edit code alone no longer determines the role.
TOOL_GRAMMAR = RoleGrammar(
    ({"u": 1}, {"a": 2}, {"u": 1, "t": 3}, {"s": 1, "t": 2}),
    (2,),
    ("user", "assistant", "tool"),
)


def make_turns_df(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns.withColumns(
        dict.fromkeys(
            [*CONFLICTING_COLUMNS, "block", "rows", "weight", "fault", "cost"],
            lit("other"),
        )
    )


def detect_faults(turns):
    seen = set()
    for _, role, text in turns:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        yield (
            "blank"
            if not last_char
            else (
                "duplicate"
                if (role, text) in seen
                else "truncated" * (last_char not in ".!?")
            )
        )
        seen.add((role, text))


def reference_min_cost_repair(turns, grammar, costs):
    """Return (cost, audit, lines) for the cheapest repair. Each state stores its full audit string to break ties."""

    def apply_edits(best_by_state, edits):
        next_best = {}
        for (state, (cost, audit, lines)), (
            edit_code,
            edit_cost,
            role,
            text,
        ) in product(best_by_state.items(), edits):
            next_state = state if role is None else grammar.moves[state].get(role[:1])
            candidate = (
                cost + edit_cost,
                audit + edit_code,
                lines + (() if role is None else (f"{role}:{text}",)),
            )
            if next_state is not None:
                next_best[next_state] = min(
                    next_best.get(next_state, candidate), candidate
                )
        return next_best

    def expand_insertions(best_by_state):
        for _ in grammar.moves:
            yield best_by_state
            best_by_state = apply_edits(
                best_by_state,
                [("I", costs.insert, role, "") for role in grammar.assignable],
            )

    best_by_state = {0: (0, "", ())}
    for (_, role, text), fault in zip(turns, detect_faults(turns)):
        edits, penalty = [("D", costs.delete, None, None)], costs.truncated * (
            fault == "truncated"
        )
        if fault not in ("blank", "duplicate"):
            edits += [
                ("K", penalty, role, text),
                *(
                    ("R", costs.rerole + penalty, new_role, text)
                    for new_role in grammar.assignable
                ),
            ]
        candidates = [
            item
            for frontier in expand_insertions(best_by_state)
            for item in apply_edits(frontier, edits).items()
        ]
        best_by_state = dict(sorted(candidates, reverse=True))
    return min(
        frontier[state]
        for frontier in expand_insertions(best_by_state)
        for state in frontier.keys() & set(grammar.accepting)
    )


def reference_repair_reports(rows, grammar=RoleGrammar(), costs=EditCosts()):
    reports = []
    for conv_id, conv_rows in groupby(
        sort_rows((c, n, role or "", text or "") for c, n, role, text in rows),
        lambda r: r[0],
    ):
        turns = [row[1:] for row in conv_rows]
        turn_numbers = {number for number, _, _ in turns} - {None}
        faults = list(detect_faults(turns))
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_illegal = sum(
            prev[1][:1] + curr[1][:1] not in grammar.legal_pairs
            for prev, curr in pairwise(turns)
        )
        cost, audit, lines = reference_min_cost_repair(turns, grammar, costs)
        counts = (
            n_gaps,
            *map(faults.count, ("blank", "duplicate", "truncated")),
            n_illegal,
        )
        reports.append(
            (
                conv_id,
                *counts,
                cost,
                audit,
                hashlib.sha256("\n".join(lines).encode()).hexdigest(),
            )
        )
    return reports


def make_random_turns(
    count,
    longest,
    roles=("user", "assistant", "user", "assistant", "system", "tool", "", None),
):
    rng = random.Random(count)
    texts = [
        "Again.",
        "Again.",
        " \n",
        None,
        *(f"Line {n}{suffix}" for n in range(20) for suffix in ("", ".", "? \t", "!")),
    ]
    return [
        (
            conv_id,
            rng.choice([None, *[3 * turn] * 8, 3]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(count)]
        for turn in range(rng.randint(1, longest))
    ]


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hello!"),
        (2, "user", " "),
        (4, "user", "And"),
    ]
    blocks = repair_conversations(
        make_turns_df(
            spark,
            [(1, *turn) for turn in [*turns, (7, "user", "And"), (8, "user", "So?")]],
        )
    )
    assert build_repair_report(blocks).first()[:-1] == (1, 3, 1, 1, 1, 4, 11, "KIKDKDR")
    assert sort_rows(explode_repaired_turns(blocks).drop("conv_id").collect()) == [
        (0, "system", "Be brief.", 0),
        (1, "user", "", None),
        (2, "assistant", "Hello!", 1),
        (3, "user", "And", 4),
        (4, "assistant", "So?", 8),
    ]


def test_short_conversations_get_min_cost_edit_script(spark):
    def brute_force_repair(roles):
        insertions = [
            ("", "", 0),
            ("I", "u", 2),
            ("I", "a", 2),
            ("II", "ua", 4),
            ("II", "au", 4),
        ]
        choices = [insertions]
        for role in roles:
            choices += [
                ("K", role[0], 0),
                ("R", "u", 2),
                ("R", "a", 2),
                ("D", "", 3),
            ], insertions
        scripts = (zip(*script) for script in product(*choices))
        return min(
            (sum(edit_costs), "".join(audit))
            for audit, role_initials, edit_costs in scripts
            if re.fullmatch("(s?(ua)+)?", "".join(role_initials))
        )

    cases = [
        roles
        for length in (1, 2, 3)
        for roles in product(["system", "user", "assistant"], repeat=length)
    ]
    rows = [
        (conv_id, turn, role, f"{turn}.")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    actual = (
        build_repair_report(repair_conversations(make_turns_df(spark, rows)))
        .sort("conv_id")
        .select("cost", "audit")
        .collect()
    )
    assert actual == list(map(brute_force_repair, cases))


@pytest.mark.parametrize("block_bytes", [4 << 20, 1_500, 1])
def test_report_matches_reference_for_any_block_size(spark, block_bytes):
    rows = (
        make_random_turns(150, 40)
        + [(-1, 5, "user", "Same row.")] * 300
        + [(-2, 0, "user", "long " * 400_000)]
    )
    blocks = repair_conversations(make_turns_df(spark, rows), block_bytes=block_bytes)
    assert sort_rows(build_repair_report(blocks).collect()) == reference_repair_reports(
        rows
    )


@pytest.mark.parametrize("block_bytes", [4 << 20, 1_000])
def test_ranks_break_ties_between_edits_with_same_code(spark, block_bytes):
    rows = make_random_turns(400, 20)
    costs = EditCosts(rerole=1, delete=2, insert=1, truncated=0)
    actual = build_repair_report(
        repair_conversations(
            make_turns_df(spark, rows), TOOL_GRAMMAR, costs, block_bytes
        )
    )
    assert sort_rows(row[:-1] for row in actual.collect()) == [
        row[:-1] for row in reference_repair_reports(rows, TOOL_GRAMMAR, costs)
    ]


def test_long_conversation_is_repaired_in_blocks_with_consecutive_turn_numbers(spark):
    rows = [
        (1, turn, "user" if turn % 2 == 0 or turn % 7 == 0 else "assistant", f"{turn}.")
        for turn in range(2_000)
    ]
    blocks = repair_conversations(make_turns_df(spark, rows), block_bytes=30_000)
    assert blocks.agg(F.max(size("turns"))).first()[0] < 150
    turns = explode_repaired_turns(blocks).sort("turn").collect()
    assert [(turn.turn, turn.role[0], turn.text) for turn in turns] == [
        (n, "ua"[n % 2], f"{n}.") for n in range(2_000)
    ]


def test_small_conversations_require_one_shuffle(spark):
    report = build_repair_report(
        repair_conversations(make_turns_df(spark, make_random_turns(5, 5)))
    )
    assert report._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_handles_empty_input_and_conversations_without_turns(spark):
    empty_df = repair_conversations(make_turns_df(spark, []))
    assert (
        empty_df.isEmpty()
        and explode_repaired_turns(empty_df).isEmpty()
        and build_repair_report(empty_df).isEmpty()
    )
    expected_conversations = make_turns_df(
        spark, [(None, 0, "user", "a"), (4, 0, "user", "a"), (4, 1, "user", "b")]
    )
    empty_report = 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()
    assert sort_rows(
        build_repair_report(empty_df, expected_conversations).collect()
    ) == [(None, *empty_report), (4, *empty_report)]


def test_rejects_invalid_costs_and_grammar(spark):
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
    with pytest.raises(ValueError, match="grammar"):
        repair_conversations(
            make_turns_df(spark, []), RoleGrammar(({"s": 1}, {}), (1,))
        )
