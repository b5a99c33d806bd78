"""Format conversations into training windows within a token budget, using only Spark SQL functions.

Each conversation's cumulative token count is divided into strides, and the turns that end in a stride become the new
turns of one window. Window boundaries are independent of each other, so conversations of any length can be formatted
in parallel. Later windows are prefixed with the system turn and recent history, which are excluded from the loss.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    first,
    floor,
    greatest,
    isnull,
    lag,
    least,
    lit,
    min_by,
    regexp_count,
    size,
    spark_partition_id,
    struct,
    substring,
    when,
)

from tickloom.llm.chat_template import ChatTemplate
from tickloom.llm.rows import explode_copies, sanitize_text
from tickloom.operators.joins import lookup_join
from tickloom.operators.skew import find_hot_keys, get_task_count
from tickloom.sources.scratch import materialize_with_stats, written

# Template overhead per turn: the opening delimiter, role, separator and closing delimiter.
_TOKENS_PER_TURN = 4

_TURN_SORT_COLUMNS = ("turn", "role", "text")
_SYSTEM_TOKENS_EXPR = "if(role = 'system', tokens, 0L)"


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count without a tokenizer.

    A token is up to four letters, up to three digits or any other non-whitespace character.
    """
    return regexp_count(text, lit(r"\p{L}{1,4}|\p{N}{1,3}|\S"))


@dataclass(frozen=True)
class TokenBudget:
    """Token limits per window: at most ``tokens`` in total, with at most ``history`` repeated from the previous window.

    ``count`` returns the token count of a text. Conversations with more than ``task_turns`` turns are distributed
    across multiple tasks, which does not affect the resulting windows.
    """

    tokens: int = 2048
    history: int = 512
    count: Callable[[Column], Column] = estimated_tokens
    task_turns: int = 10_000

    def __post_init__(self) -> None:
        if not 0 <= self.history < self.tokens:
            raise ValueError("the history must be smaller than the budget")


def build_chat_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Build training windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per window with ``conv_id``; ``position``, the token offset of its first new turn in the
    conversation; the formatted ``text``; ``n_repeated``, the number of leading turns repeated from earlier windows;
    ``n_tokens``; and ``loss_spans``, each with a zero-based ``start`` and a ``length`` in characters. Every assistant
    text is covered by the loss mask of exactly one window. If a conversation starts with a system turn, so does each
    of its windows.

    Turns are never split: a turn that does not fit alongside the system turn gets its own window, flagged as
    ``over_budget``. Null roles and texts are treated as empty, and all rows with a null id form one conversation.
    Null turn numbers sort last, ties are broken by role and text, and duplicate rows count as separate turns. Other
    columns are ignored, and empty input produces no windows.
    """
    turns_with_tokens = turns.select(
        col("conv_id").cast("bigint"),
        # Wrap the id in a struct to get a null-safe join key.
        struct("conv_id").alias("conversation"),
        struct(
            isnull("turn").alias("last"), col("turn").cast("bigint").alias("number")
        ).alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
        (budget.count(sanitize_text()).cast("bigint") + _TOKENS_PER_TURN).alias(
            "tokens"
        ),
    )
    hot_keys = materialize_with_stats(
        find_hot_keys(turns_with_tokens, ["conversation"], budget.task_turns)
    )
    history_turns = F.filter(
        "turns",
        lambda turn: (turn["position"] >= col("end") - budget.history)
        & ~turn["retained"],
    )
    # Turn rows carry only the system turn's token count. Its text is copied directly from the first window.
    system_text = expr("array_join(filter(turns, turn -> turn.retained).text, '')")

    # All steps for non-skewed conversations share a single shuffle.
    windows = _windows(
        _with_turn_positions(
            turns_with_tokens.join(hot_keys, "conversation", "left_anti")
        ),
        budget,
        template,
    )
    position_spec = Window.partitionBy("conv_id").orderBy("position")
    windows = windows.withColumns(
        {
            "tail": lag(history_turns).over(position_spec),
            "system": first(system_text).over(position_spec),
        }
    )
    if not hot_keys.isEmpty():
        skewed_windows = _windows(
            _with_turn_positions_by_range(
                turns_with_tokens.join(hot_keys, "conversation", "left_semi")
            ),
            budget,
            template,
        )
        skewed_windows = written(skewed_windows, "windows")
        histories = skewed_windows.select(
            "conversation", col("end").alias("position"), history_turns.alias("tail")
        )
        system_texts = materialize_with_stats(
            skewed_windows.filter("position = 0").select(
                "conversation", system_text.alias("system")
            )
        )
        skewed_windows = lookup_join(
            skewed_windows.join(histories, ["conversation", "position"], "left"),
            system_texts,
            "conversation",
        )
        windows = windows.unionByName(skewed_windows)
    return _with_context(windows, budget, template)


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's token offset as ``position``, and the conversation's ``system_tokens`` (0 if no system turn)."""
    cumulative_spec = (
        Window.partitionBy("conv_id")
        .orderBy(*_TURN_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = F.sum("tokens").over(cumulative_spec) - col("tokens")
    return turns.withColumns(
        {
            "position": position,
            "system_tokens": first(expr(_SYSTEM_TOKENS_EXPR)).over(cumulative_spec),
        }
    )


def _with_turn_positions_by_range(turns: DataFrame) -> DataFrame:
    """Add the same columns as `_with_turn_positions` for long conversations, regardless of turn numbering.

    Duplicate rows are collapsed and the turns are range-partitioned evenly. Only the per-range totals go through a
    window function over the whole conversation.
    """
    distinct_turns = turns.groupBy(*turns.columns).agg(
        F.count("*").alias("copies"), F.sum("tokens").alias("total")
    )
    # Spark collects a sample of the keys to find range boundaries, so include only enough text to break ties.
    range_keys = "conversation", "turn", "role", substring("text", 1, 64)
    partitioned = distinct_turns.repartitionByRange(
        get_task_count(turns.sparkSession), *range_keys
    )
    partitioned = written(
        partitioned.withColumn("range", spark_partition_id()), "turns"
    )

    first_system_tokens = min_by(expr(_SYSTEM_TOKENS_EXPR), struct(*_TURN_SORT_COLUMNS))
    range_totals = partitioned.groupBy("conversation", "range").agg(
        F.sum("total").alias("size"), first_system_tokens.alias("opener")
    )
    range_spec = Window.partitionBy("conversation").orderBy("range")
    offset = F.sum("size").over(range_spec) - col("size")
    system_tokens = first("opener").over(range_spec)
    range_offsets = range_totals.select(
        "conversation",
        "range",
        offset.alias("before"),
        system_tokens.alias("system_tokens"),
    )
    end = col("before") + F.sum("total").over(
        Window.partitionBy("conversation", "range").orderBy(*_TURN_SORT_COLUMNS)
    )
    exploded = explode_copies(
        partitioned.join(range_offsets, ["conversation", "range"]).withColumn(
            "end", end
        )
    )
    return exploded.withColumn("position", expr("end - total + copy * tokens"))


def _windows(
    turns: DataFrame, budget: TokenBudget, template: ChatTemplate
) -> DataFrame:
    """Group turns into windows, each with its formatted, sorted new ``turns`` spanning ``position`` to ``end``."""
    system_tokens = col("system_tokens")
    position = col("position")
    end = position + col("tokens")
    # The first stride is the full budget; later strides reserve space for the system turn and the history.
    # With a long system turn, the history allowance shrinks until it is no larger than that of the new turns.
    min_stride = least(
        floor((budget.tokens - system_tokens) / 2), lit(budget.tokens - budget.history)
    )
    stride = greatest(
        budget.tokens - budget.history - system_tokens, min_stride, lit(1)
    )
    stride_index = greatest(ceil((end - budget.tokens) / stride), lit(0))
    # A turn that starts before the history allowance would overflow its stride's window, so it gets its own.
    needs_own_window = (stride_index > 0) & (
        position < system_tokens + stride_index * stride
    )
    turn = struct(
        position,
        template.turn(col("role"), col("text")).alias("text"),
        F.length(template.header(col("role"))).alias("header"),
        (col("role") == "assistant").alias("target"),
        (position < system_tokens).alias("retained"),
    )
    return turns.groupBy(
        "conv_id",
        "conversation",
        system_tokens,
        stride_index.alias("number"),
        needs_own_window.alias("alone"),
    ).agg(
        F.min(position).alias("position"),
        F.max(end).alias("end"),
        array_sort(collect_list(turn)).alias("turns"),
    )


def _with_context(
    windows: DataFrame, budget: TokenBudget, template: ChatTemplate
) -> DataFrame:
    """Render each window, prefixed with the ``system`` turn and as much of the previous window's ``tail`` as fits."""
    remaining_tokens = (
        budget.tokens - col("system_tokens") - (col("end") - col("position"))
    )
    history = F.filter(
        coalesce("tail", array()),
        lambda turn: col("position") - turn["position"] <= remaining_tokens,
    )
    windows = windows.withColumn("history", history)

    repeats_system = expr("position > 0 AND system_tokens > 0")
    system_text = when(repeats_system, col("system")).otherwise("")
    n_tokens_expr = "end - coalesce(get(history, 0).position, position) + if(position > 0, system_tokens, 0)"
    windows = windows.withColumns(
        {
            "context": concat(system_text, array_join("history.text", "")),
            "n_repeated": repeats_system.cast("int") + size("history"),
            "n_tokens": expr(n_tokens_expr),
        }
    )
    return windows.select(
        "conv_id",
        "position",
        concat("context", array_join("turns.text", "")).alias("text"),
        "n_repeated",
        "n_tokens",
        (col("n_tokens") > budget.tokens).alias("over_budget"),
        _loss_spans(col("turns"), F.length("context"), template).alias("loss_spans"),
    )


def _loss_spans(turns: Column, start_offset: Column, template: ChatTemplate) -> Column:
    """Return the character spans of the target turns' texts, given that the turns begin at ``start_offset``."""

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        turn_length = F.length(turn["text"])
        start = acc["at"] + turn["header"]
        length = turn_length - turn["header"] - len(template.closing)
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(turn["target"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct((acc["at"] + turn_length).alias("at"), spans.alias("spans"))

    initial = struct(
        start_offset.alias("at"),
        array().cast("array<struct<start int, length int>>").alias("spans"),
    )
    return aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])
