"""Check phrase counts and collocations against an in-memory reference implementation, using synthetic texts."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
)
from tickloom.llm import phrase_counts
from tickloom.llm.collocations import score_collocations, rank_top_collocations
from tickloom.llm.phrase_counts import PartitioningConfig, count_frequent_phrases

LAYOUTS = {
    "usual": PartitioningConfig(),
    "cut texts, colliding fingerprints and hubs": PartitioningConfig(
        8_000, bucket_phrases=9_000, spare_bits=-6, fan_out=3
    ),
}
ROWS = [
    *make_edge_case_rows(),
    *(
        (n, prose(n, 300, tag or "aa"), tag)
        for n in range(12)
        for tag in ("aa", "bb", None)
    ),
    *[(20, "Ha ha\tha  HA;ha É é\u00a0x \x1c\x00 \x0cha", "und")] * 4,
    (21, "only", "rare"),
    (22, "...", "mute"),
]


def reference_phrase_counts(rows, min_count, longest=4):
    counts = Counter()
    for _, text, lang in rows:
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", clause)
            ngrams = (
                words[start:end]
                for start in range(len(words))
                for end in range(start, min(start + longest, len(words)) + 1)
            )
            counts.update((lang or "und", " ".join(ngram)) for ngram in ngrams)
    return {
        key: count for key, count in counts.items() if count >= min_count or not key[1]
    }


def reference_collocations(counts):
    padded_counts = [
        (lang, f" {phrase} ", count) for (lang, phrase), count in counts.items()
    ]
    for (lang, phrase), freq in counts.items():
        words, padded = phrase.split(" "), f" {phrase} "
        superphrase_counts = (
            count
            for tag, other, count in padded_counts
            if tag == lang and padded != other and padded in other
        )
        if len(words) > 1 and all(
            100 * count < 80 * freq for count in superphrase_counts
        ):
            split_counts = [
                [counts[lang, " ".join(part)] for part in (words[:k], words[k:])]
                for k in range(1, len(words))
            ]
            left, right = min(
                split_counts, key=lambda pair: 2_000_000 * freq // sum(pair)
            )
            yield lang, phrase, freq, left, right, counts[
                lang, ""
            ], 2_000_000 * freq // (left + right)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_phrase_counts_match_reference(spark, layout):
    actual = count_frequent_phrases(
        documents(spark, ROWS), 4, layout=LAYOUTS[layout]
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (*key, count) for key, count in reference_phrase_counts(ROWS, 4).items()
    )


def test_hash_collisions_are_resolved_within_segment(monkeypatch):
    monkeypatch.setattr(
        phrase_counts, "_hashes", lambda strings, _: np.ones(len(strings), np.uint64)
    )
    rows = [(1, prose(1), "aa"), (1, prose(1), "bb"), (2, "a b  c\td, e", "aa")]
    counts = Counter()
    batch = pa.record_batch(
        {"lang": [row[2] for row in rows], "text": [row[1] for row in rows]}
    )
    for segment_size in (8, 100, 10_000):
        for segment_batch in phrase_counts._build_segments([batch], segment_size, 5):
            segment = phrase_counts._Segment(
                segment_batch.append_column("segment", [7]), 5
            )
            for row in segment.phrases(*segment.entries(20)[1:], 1).to_pylist():
                counts[row["lang"], row["phrase"]] += row["count"]
    assert counts == {
        key: 3 * count for key, count in reference_phrase_counts(rows, 1, 5).items()
    }


def test_top_collocations_match_reference(spark):
    ranked = sorted(
        reference_collocations(reference_phrase_counts(ROWS, 4)),
        key=lambda r: (r[0], -r[6], -r[2], r[1].encode()),
    )
    expected = [
        (lang, rank, *row[1:])
        for lang in {row[0] for row in ranked}
        for rank, row in enumerate([row for row in ranked if row[0] == lang][:50], 1)
    ]
    assert sort_rows(
        rank_top_collocations(
            score_collocations(documents(spark, ROWS), 4), 50
        ).collect()
    ) == sort_rows(expected)


def test_collocations_match_hand_computed_example(spark):
    text = (
        "New York City. " * 4
        + "new york, york, York! old york; old york; old city; old city"
    )
    assert rank_top_collocations(
        score_collocations(documents(spark, [(1, text, "en")]), 2)
    ).sort("rank").collect() == [
        ("en", 1, "new york city", 4, 5, 6, 24, 727_272),
        ("en", 2, "old city", 2, 4, 6, 24, 400_000),
        ("en", 3, "old york", 2, 4, 9, 24, 307_692),
    ]


def test_empty_input_returns_no_collocations(spark):
    assert (
        rank_top_collocations(score_collocations(documents(spark, []))).collect() == []
    )
