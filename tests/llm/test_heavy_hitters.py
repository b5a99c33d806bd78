"""Check heavy hitters against exact in-memory counts, both with and without a second pass."""

from collections import Counter

import pytest

from tests.llm.corpus import sort_rows
from tickloom.llm.heavy_hitters import find_heavy_hitters

WANTED, REPORTED = 2, 3

# Each case holds the item weights for three partitions and whether a second pass is required.
CASES = {
    "steep": (
        [{"a": 90, "b": 50, "c": 9, f"tail{task}": 2, "z": 1} for task in range(3)],
        False,
    ),
    "few": ([{"a": 1}, {}, {"a": 1}], False),
    "a leader is light once": (
        [{"a": 90, "b": 50}, {"a": 90, "b": 50}, {"x": 5, "y": 4, "z": 3, "b": 1}],
        True,
    ),
    "a leader is never reported": (
        [
            {**{f"{prefix}{task}": 5 for prefix in "xyz"}, "quiet": 4}
            for task in range(3)
        ],
        True,
    ),
    "an unreported item wins a tie": (
        [{"m": 9, "n": 2, f"x{task}": 3, "a": 2} for task in range(3)],
        True,
    ),
}


def reference_top_items(lang):
    totals = sum(map(Counter, CASES[lang][0]), Counter())
    ranked = sorted(totals.items(), key=lambda entry: (-entry[1], entry[0]))
    return [
        (lang, "word", *entry, rank) for rank, entry in enumerate(ranked[:WANTED], 1)
    ]


@pytest.mark.parametrize(
    "langs",
    [[], ["steep", "few"], list(CASES)],
    ids=["no rows", "settled", "some in doubt"],
)
def test_top_items_are_exact_and_only_unresolved_languages_are_rescanned(spark, langs):
    partitions = [
        [
            (lang, "word", *entry)
            for lang in langs
            for entry in CASES[lang][0][n].items()
        ]
        for n in range(3)
    ]
    rdd = spark.sparkContext.parallelize(partitions, 3).flatMap(iter)
    weights_df = spark.createDataFrame(
        rdd, "lang string, kind string, item string, weight bigint"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    actual = find_heavy_hitters(
        weights_df, track_rows_read, {"word": WANTED}, REPORTED
    ).collect()
    assert sort_rows(actual) == sort_rows(
        row for lang in langs for row in reference_top_items(lang)
    )
    assert rows_read.value == sum(
        1 + CASES[row[0]][1] for partition in partitions for row in partition
    )
