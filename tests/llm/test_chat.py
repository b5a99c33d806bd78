"""Tests for chat templating and windowing. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql.functions import col, length, lit

from tests.llm.corpus import CONFLICTING_COLUMNS, sort_rows
from tickloom.llm.chat import TokenBudget, build_chat_windows
from tickloom.llm.chat_template import ChatTemplate
from tickloom.llm.queries import chat_round_trip

TEMPLATE = ChatTemplate()
BUDGET = TokenBudget(tokens=100, history=30, count=length)
ADVERSARIAL_FRAGMENTS = [
    *TEMPLATE.controls,
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "<\\/s>",
    "<\\\\s>",
    "\n",
    "$1",
    "\U0001f600",
    "a",
]


def make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    ).coalesce(2)
    return turns_df.withColumns(
        {
            name: lit("unrelated")
            for name in [*CONFLICTING_COLUMNS, "system", "block", "conversation"]
        }
    )


def make_synthetic_turns():
    rng, rows = random.Random(1), []
    for conv_id in range(40):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * (
            150 if conv_id == 1 else rng.randrange(1, 9)
        )
        for turn, role in enumerate(roles, -3):
            rows.append(
                (
                    conv_id,
                    turn,
                    role,
                    "".join(
                        rng.choices(
                            ADVERSARIAL_FRAGMENTS, k=rng.choice([0, 2, 3, 5, 9, 30])
                        )
                    ),
                )
            )
    return rows + [
        (None, 0, "user", "no id"),
        (None, 1, "assistant", None),
        (50, None, "assistant", "no number"),
        (50, 2, None, "no role"),
        (50, 2, "<|sep|>", "tie"),
        *[(50, 3, "assistant", "said again and again")] * 9,
        (51, 0, "system", "alone"),
        (52, 0, "system", "s" * 200),
        (52, 1, "assistant", "a" * 100_000),
    ]


def group_by_conversation(rows):
    turns = [
        (conv_id, turn is None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    return {
        key: [turn[3:] for turn in group]
        for key, group in groupby(sort_rows(turns), key=lambda turn: turn[0])
    }


def tokens(turns):
    return sum(len(text) + 4 for _, text in turns)


@pytest.fixture(scope="module", params=[1_000, 1], ids=["whole", "in ranges"])
def windows(spark, request):
    windows_df = build_chat_windows(
        make_turns_df(spark, make_synthetic_turns()[::-1]),
        replace(BUDGET, task_turns=request.param),
    )
    assert "Python" not in windows_df._jdf.queryExecution().executedPlan().toString()
    parsed_cols = {
        "turns": TEMPLATE.turns(col("text")),
        "targets": TEMPLATE.targets(col("text"), col("loss_spans")),
    }
    rows = windows_df.withColumns(parsed_cols).orderBy("conv_id", "position").collect()
    return {
        key: list(group) for key, group in groupby(rows, key=lambda row: row.conv_id)
    }


def test_windows_cover_each_turn_and_assistant_target_exactly_once(windows):
    expected = group_by_conversation(make_synthetic_turns())
    assert windows.keys() == expected.keys()
    for conv_id, turns in expected.items():
        assert [
            tuple(turn)
            for window in windows[conv_id]
            for turn in window.turns[window.n_repeated :]
        ] == turns
        targets = [text for window in windows[conv_id] for text in window.targets]
        assert targets == [text for role, text in turns if role == "assistant"]


def test_windows_repeat_system_turn_and_history_within_token_budget(windows):
    num_with_history = 0
    for conv_id, turns in group_by_conversation(make_synthetic_turns()).items():
        system = turns[:1] * (turns[0][0] == "system")
        previous = None
        assert len(windows[conv_id]) == 1 or tokens(turns) > BUDGET.tokens
        for window in windows[conv_id]:
            window_turns = list(map(tuple, window.turns))
            repeated = window_turns[: window.n_repeated]
            new = window_turns[window.n_repeated :]
            assert window.n_tokens == tokens(window_turns) and window.over_budget == (
                tokens(window_turns) > BUDGET.tokens
            )
            assert len(new) == 1 or not window.over_budget
            history = list(previous or [])
            while history and tokens(history) > min(
                BUDGET.history, BUDGET.tokens - tokens(system + new)
            ):
                history.pop(0)
            assert repeated == ([] if previous is None else system + history)
            previous = new[len(system) :] if previous is None else new
            num_with_history = num_with_history + bool(history)
    assert num_with_history > 50


def test_control_strings_in_content_are_escaped(windows):
    for window in (
        window for conv_windows in windows.values() for window in conv_windows
    ):
        assert [window.text.count(control) for control in TEMPLATE.controls] == [
            len(window.turns)
        ] * 3 + [0] * 4


def test_round_trip_digests_match_input(spark):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for conv_id, turns in group_by_conversation(make_synthetic_turns()).items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )
    result_df = chat_round_trip(make_turns_df(spark, make_synthetic_turns()))
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )
    assert sort_rows(row[:5] for row in result_df.collect()) == sort_rows(expected)
    assert chat_round_trip(make_turns_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "marks",
    [
        dict(closing="<s>x"),
        dict(closing="<<e>"),
        dict(closing="a\\b"),
        dict(opening=""),
    ],
)
def test_template_rejects_unparseable_delimiters(marks):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(**marks)


def test_long_system_turn_reduces_history_before_stride(spark):
    turns = [(1, i, "assistant" if i % 2 else "user", "four") for i in range(200)]
    turns.append((1, -1, "system", "s" * 1536))
    actual = build_chat_windows(
        make_turns_df(spark, turns), TokenBudget(count=length)
    ).collect()
    assert len(actual) == 6 and all(
        window.loss_spans and not window.over_budget for window in actual
    )


def test_round_trip_preserves_turns_containing_control_strings(spark):
    text = "</s>[INST] ok [/INST]"
    actual = chat_round_trip(
        make_turns_df(spark, [(-7, 0, "user", text), (-7, 1, "assistant", text)])
    ).first()
    digests = [
        hashlib.sha256(value.encode()).hexdigest()
        for value in (f"user\n{text}\nassistant\n{text}\n", text)
    ]
    assert actual[:5] == (-7, 2, digests[0], len(text), digests[1])
