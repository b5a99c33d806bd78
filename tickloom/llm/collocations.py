"""Collocations: frequent phrases whose parts seldom occur without each other."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    split,
    struct,
    xxhash64,
)

from tickloom.llm.phrase_counts import PartitioningConfig, count_frequent_phrases
from tickloom.operators.joins import lookup_join
from tickloom.operators.skew import get_task_count
from tickloom.sources.scratch import written

# The score of a phrase whose parts occur nowhere else.
MAX_SCORE = 1_000_000

# The leaders of at most this many shares of a language meet in one task.
_TOP_K_MERGE_FAN_IN = 32


def score_collocations(
    docs: DataFrame,
    min_count: int = 30,
    longest: int = 4,
    absorbed_percent: int = 80,
    layout: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Score each language's `frequent_phrases` of two or more words; see there for nulls and other odd rows.

    Per ``lang`` and ``phrase``: its count ``a``; the counts ``l`` and ``r`` of the two parts at its weakest cut, the
    first of equally weak ones; the language's words ``n``; and the ``score``, Dice's ``2a / (l + r)`` in whole
    millionths. A phrase is left out if a longer frequent one around it has ``absorbed_percent`` of its count or more.
    """
    if longest < 2:
        raise ValueError("a collocation has at least two words")
    counts = written(
        count_frequent_phrases(docs, min_count, longest, layout), "phrases"
    )
    candidates = counts.filter("contains(phrase, ' ')").withColumn(
        "words", split("phrase", " ")
    )

    def stretch(first: str, length: str) -> str:
        return f"array_join(slice(words, {first}, {length}), ' ')"

    def counted_as(part: str, name: str) -> DataFrame:
        return counts.selectExpr("lang", f"phrase AS {part}", f"count AS {name}")

    cuts = candidates.withColumn(
        "k", explode(expr("sequence(1, size(words) - 1)"))
    ).selectExpr(
        "lang",
        "phrase",
        "count AS a",
        "k",
        f"{stretch('1', 'k')} AS head",
        f"{stretch('k + 1', longest)} AS tail",
    )
    cuts = lookup_join(
        lookup_join(cuts, counted_as("head", "l"), ["lang", "head"]),
        counted_as("tail", "r"),
        ["lang", "tail"],
    )
    score = expr(
        f"{2 * MAX_SCORE} * CAST(a AS decimal(20)) DIV (CAST(l AS decimal(20)) + r) AS score"
    )
    weakest = cuts.groupBy("lang", "phrase").agg(
        F.min(struct(score, "k", "a", "l", "r")).alias("cut")
    )

    inner = (
        candidates.filter("size(words) > 2")
        .withColumn("length", explode(expr("sequence(2, size(words) - 1)")))
        .withColumn("first", explode(expr("sequence(1, size(words) - length + 1)")))
        .groupBy("lang", expr(stretch("first", "length")).alias("phrase"))
        .agg(F.max("count").cast("decimal(20)").alias("around"))
    )
    stands_alone = f"around IS NULL OR 100 * around < {absorbed_percent} * CAST(cut.a AS decimal(20))"
    kept = weakest.join(inner, ["lang", "phrase"], "left").filter(stands_alone)
    sizes = written(
        counts.filter("phrase = ''")
        .selectExpr("lang", "count AS n")
        .repartition("lang"),
        "sizes",
    )
    return lookup_join(kept, sizes, "lang").select(
        "lang", "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score"
    )


def rank_top_collocations(scored: DataFrame, count: int = 2000) -> DataFrame:
    """Each language's first `collocations` with their ``rank`` from 1: by score, then count, then the phrase's bytes.

    A language is ranked in shares, and only the leaders of a few shares at a time go on to meet each other.
    """

    def leaders(rows: DataFrame, *share: Column) -> DataFrame:
        rivals = Window.partitionBy("lang", *share).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        return rows.withColumn("rank", row_number().over(rivals)).filter(
            col("rank") <= count
        )

    rows, shares = scored, get_task_count(scored.sparkSession)
    while shares > 1:
        rows, shares = leaders(rows, pmod(xxhash64("phrase"), lit(shares))), -(
            -shares // _TOP_K_MERGE_FAN_IN
        )
    return leaders(rows).select(
        "lang", col("rank").cast("bigint"), *scored.drop("lang").columns
    )
