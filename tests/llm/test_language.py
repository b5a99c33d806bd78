import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from tests.llm.corpus import SYLLABLES, documents, sort_rows, make_edge_case_rows, prose
from tickloom.llm.language import (
    NgramFeatures,
    LanguageModel,
    identify_languages,
    filter_by_language,
)
from tickloom.llm.queries import language_predictions

ROWS = make_edge_case_rows() + [
    (10 + n, prose(n, language=language), language)
    for n, language in enumerate(list(SYLLABLES) * 5)
]


def buckets_of(text, features=NgramFeatures()):
    counts = Counter()
    padded = " " + regex.sub(r"[^\p{L}\p{M}]+", " ", text.lower()) + " "
    for start in range(len(padded)):
        ngram_hash = 1
        for character in padded[start : start + features.longest]:
            ngram_hash = (ngram_hash + ord(character)) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 32 - features.bits] += 1
    return counts


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(documents(spark, ROWS))


def test_features_count_each_ngram_once_across_windows():
    texts = [
        "",
        prose(1, 9_000),
        "Ab",
        *[""] * 20_000,
        prose(2, 6_000, "cc"),
        "\U0001f600",
    ]
    actual = [Counter() for _ in texts]
    for window_counts in NgramFeatures().counts(pa.array(texts)):
        for row, bucket, count in zip(*(values.tolist() for values in window_counts)):
            actual[row][bucket] += count
    assert actual == list(map(buckets_of, texts))


def test_model_stores_smoothed_log_probabilities(model):
    counts = sum(
        (buckets_of(text) for _, text, language in ROWS if language == "cc"), Counter()
    )
    probabilities = (
        0.99 * np.array([counts[bucket] for bucket in range(2**16)]) / counts.total()
        + 0.01 / 2**16
    )
    assert model.languages == list(SYLLABLES)
    np.testing.assert_allclose(
        model.log_probabilities[2], np.log(probabilities), rtol=1e-6
    )


def test_prediction_uses_full_text_and_ignores_existing_tag(spark, model):
    expected_by_text = {
        prose(50, 6, "aa"): "aa",
        prose(50, 6, "bb").upper().replace(" ", "!! "): "bb",
        f"{prose(50, 6_000, 'bb')} {prose(50, 30_000, 'cc')}": "cc",
        "12 + 34 \U0001f600": "und",
        "": "und",
        None: "und",
    }
    docs = documents(
        spark, [(i or None, text, "bb") for i, text in enumerate(expected_by_text)] * 2
    )
    actual = sort_rows(identify_languages(docs, model).collect())
    assert [language for _, language, _ in actual[::2]] == list(
        expected_by_text.values()
    ) and actual[::2] == actual[1::2]
    assert all(
        score == 0 if language == "und" else 0.9 < score <= 1
        for _, language, score in actual
    )
    filtered_df = filter_by_language(docs, model, languages=["bb", "cc"])
    assert filtered_df.schema == docs.schema and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [1, 1, 2, 2]


@pytest.mark.parametrize("cells", [1 << 24, 2 << 16], ids=["one matrix", "two blocks"])
def test_predictions_match_reference_naive_bayes(spark, cells):
    texts = {
        tag: [text for _, text, language in ROWS if language == tag and text]
        for tag in SYLLABLES
    }
    counts = {
        tag: sum(map(buckets_of, tag_texts), Counter())
        for tag, tag_texts in texts.items()
    }

    def joint_likelihood(text, tag):
        frequencies = (
            np.array([counts[tag][bucket] for bucket in buckets_of(text).elements()])
            / counts[tag].total()
        )
        return len(texts[tag]) * np.prod(
            (0.99 * frequencies + 0.01 / 2**16) ** (1 / 10)
        )

    samples = [
        (None, "ka"),
        (1, "ung да"),
        (1, "vi ber"),
        (2, "ra"),
        (2, "ra"),
        (3, "же"),
    ]
    docs = documents(spark, [*samples, (4, None), (5, "12")])
    model = LanguageModel.fit(documents(spark, ROWS), cells=cells)
    expected = [(4, "und", 0), (5, "und", 0)]
    for doc_id, text in samples:
        likelihoods = {tag: joint_likelihood(text, tag) for tag in SYLLABLES}
        expected.append(
            (
                doc_id,
                max(likelihoods, key=likelihoods.get),
                max(likelihoods.values()) / sum(likelihoods.values()),
            )
        )
    actual = sort_rows(identify_languages(docs, model).collect())
    assert actual == [
        (*row[:2], pytest.approx(row[2], abs=1e-4)) for row in sort_rows(expected)
    ]
    filtered_rows = filter_by_language(docs, model, 0.9).collect()
    assert sort_rows(row[:1] for row in filtered_rows) == sort_rows(
        row[:1] for row in expected if row[2] >= 0.9
    )


def test_supports_thousands_of_language_tags(spark):
    docs = documents(
        spark, [(n, chr(0x4E00 + n) * 5, f"tag {n}") for n in range(3_000)]
    )
    model = LanguageModel.fit(docs, NgramFeatures(bits=14))
    assert all(
        row.lang_pred == f"tag {row.doc_id}"
        for row in identify_languages(docs, model).collect()
    )


def test_ties_resolve_to_first_language_alphabetically(spark):
    tied_model = LanguageModel.fit(
        documents(spark, [(1, "same", "yy"), (2, "same", "xx")])
    )
    assert tied_model.classify(pa.array(["same"])).to_pylist() == [
        {"lang_pred": "xx", "score": 0.5}
    ]


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(documents(spark, []))
    assert identify_languages(documents(spark, []), empty_model).collect() == []
    assert sort_rows(
        identify_languages(documents(spark, [(1, "text")]), empty_model).collect()
    ) == [(1, "und", 0)]


def test_held_out_accuracy_meets_threshold(spark, medium_data):
    tags = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    }
    predictions = language_predictions(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == tags[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
