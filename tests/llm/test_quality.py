import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    SYLLABLES,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    split_words,
)
from tickloom.llm import quality
from tickloom.llm.queries import quality_report

CLEAN_ROWS = [
    (100 + n, prose(100 + n, language=language), language)
    for n, language in enumerate(list(SYLLABLES) * 12)
]

# Deliberate corruptions that the base rules do not detect.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(re.findall(r"\w{4,}", text)),
]
LOW_QUALITY_ROWS = [
    (200 + n, corrupt(prose(200 + n, 400)), "aa")
    for n, corrupt in enumerate(TEXT_CORRUPTIONS * 4)
]


def base_counts(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeated, len(words) < 50 or 2 * n_repeated > len(words)


@pytest.fixture(scope="module")
def references(spark):
    return quality.fit_reference_profiles(
        documents(spark, CLEAN_ROWS + LOW_QUALITY_ROWS + make_edge_case_rows())
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é#\n\r\x0b\x1c", max_size=60), min_size=1, max_size=4))
def test_base_counts_match_reference_implementation(texts):
    actual = quality.evaluate_texts(
        pa.array(["other text", *texts])[1:], [], quality.QualityRules()
    ).to_pylist()
    assert [tuple(row.values())[:6] for row in actual] == list(map(base_counts, texts))


def test_jensen_shannon_distance_matches_known_values():
    counts = np.array([[7, 0], [0, 3], [5, 5], [0, 0]])
    # For (1/2, 1/2) against (1, 0) the divergence is H(3/4, 1/4) - 1/2.
    expected = [0, 1, (0.811278 - 0.5) ** 0.5, np.nan]
    assert quality.jensen_shannon_distance(counts, np.array([1, 0])) == pytest.approx(
        expected, nan_ok=True
    )


def test_reference_profiles_contain_most_frequent_words_per_language(references):
    assert {profile.language: set(profile.words[:8]) for profile in references} == {
        k: set(v) for k, v in SYLLABLES.items()
    }


def test_drops_low_quality_and_keeps_clean_text_regardless_of_language_tag(
    spark, references
):
    mistagged_rows = [
        (300, prose(300, 55, "cc"), "aa"),
        (301, prose(301, 55, "bb"), None),
    ]
    docs = documents(spark, CLEAN_ROWS + LOW_QUALITY_ROWS + mistagged_rows)
    filtered_df = quality.keep_good(docs, references)
    assert filtered_df.schema == docs.schema
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        row[0] for row in CLEAN_ROWS + mistagged_rows
    ]


def test_skips_histogram_check_for_short_texts(references):
    uppercase_texts = pa.array([prose(1, 20).upper(), prose(1, 200).upper()])
    results = quality.evaluate_texts(
        uppercase_texts,
        references,
        quality.QualityRules(min_words=10, max_word_distance=1),
    ).to_pylist()
    assert [result["kept"] for result in results] == [True, False]


def test_computes_counts_for_every_edge_case_row(spark, references):
    actual = quality.assess_quality(
        documents(spark, make_edge_case_rows()), references
    ).collect()
    assert sort_rows(row[:7] for row in actual) == sort_rows(
        (doc_id, *base_counts(text)) for doc_id, text, _ in make_edge_case_rows()
    )
    assert all(
        row.kept != row.base_failed
        and (row.word_distance is None) == (row.n_words == 0)
        for row in actual
    )


def test_empty_input_returns_no_profiles_or_rows(spark):
    assert quality.fit_reference_profiles(documents(spark, [])) == []
    assert quality.assess_quality(documents(spark, []), []).collect() == []


def test_filter_decisions_agree_with_held_out_labels(spark, medium_data):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    }
    base_passed_rows = [
        row
        for row in quality_report(spark, medium_data).collect()
        if not row.base_failed
    ]
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept)
        for row in base_passed_rows
        if row.doc_id in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False] > 0


def test_results_are_independent_of_reference_block_size(spark):
    docs = documents(spark, make_edge_case_rows() + CLEAN_ROWS + LOW_QUALITY_ROWS)
    single_block, multi_block = (
        quality.fit_reference_profiles(docs, block_size=size) for size in (3, 2)
    )
    assert [len(block) for block in multi_block] == [2, 1]
    for transform in (quality.assess_quality, quality.keep_good):
        assert sort_rows(transform(docs, multi_block).collect()) == sort_rows(
            transform(docs, single_block).collect()
        )
