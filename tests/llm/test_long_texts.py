"""Verify that chunking and batching long texts does not change results. All texts are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, sort_rows, prose, split_words
from tickloom.llm import batches
from tickloom.llm.cross_entropy import ModelPair
from tickloom.llm.license_texts import BASE_PHRASES, NOTICES
from tickloom.llm.licenses import ChainingConfig, LicenseScanner
from tickloom.llm.minhash import compute_shingle_sets
from tickloom.llm.quality import QualityRules, evaluate_texts
from tickloom.llm.text_profile import TextProfile
from tickloom.llm.tokens import TextEncoder

NOTICE = next(iter(NOTICES.values()))[0]
TEXTS = {
    "prose": f" {prose(1, 300)}\n{NOTICE} MIT License\n{prose(2, 200, 'cc')} \U0001f600 ## {prose(1, 300)}\n",
    "long gaps and words": " " * 100
    + "a"
    + "\n" * 90
    + "é" * 150
    + " b" * 7
    + " "
    + "x" * 99,
    "blank": " \t" * 100,
    "empty": "",
}


def patch_small_chunk_sizes(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 40)
    monkeypatch.setattr(batches, "LOT_SIZE", 7)


def analyze_texts(texts):
    profile = TextProfile(texts)
    return (
        evaluate_texts(texts, [], QualityRules()).to_pylist(),
        profile.class_counts.tolist(),
        dict(
            zip(
                profile.words.distinct.to_pylist(),
                profile.term_weights(np.array([3.0])),
            )
        ),
        LicenseScanner(BASE_PHRASES, NOTICES, ChainingConfig())(texts).to_pylist(),
        [array.tolist() for array in compute_shingle_sets(texts, 5)],
    )


@pytest.mark.parametrize("text", TEXTS.values(), ids=TEXTS)
def test_chunking_preserves_bytes_and_word_boundaries(monkeypatch, text):
    patch_small_chunk_sizes(monkeypatch)
    chunks = [
        chunk[0].as_py()
        for chunk in batches.split_long_text(pa.array(["before", text, "after"])[1:2])
    ]
    assert "".join(chunks) == text and (len(chunks) > 1) == bool(text)
    assert [word for chunk in chunks for word in split_words(chunk)] == split_words(
        text
    )


@pytest.mark.parametrize("text", TEXTS.values(), ids=TEXTS)
def test_counts_spans_and_shingles_are_independent_of_chunk_size(monkeypatch, text):
    expected = analyze_texts(pa.array([text]))
    patch_small_chunk_sizes(monkeypatch)
    assert analyze_texts(pa.array([text])) == expected


@pytest.mark.parametrize("text", TEXTS.values(), ids=TEXTS)
def test_chunked_token_ids_match_unchunked(monkeypatch, tokenizer, plain_ids, text):
    encoder = TextEncoder(Path(tokenizer).read_text(encoding="utf-8"), end_id=1)
    patch_small_chunk_sizes(monkeypatch)
    ids, offsets = encoder(pa.array([text]))
    assert ids.tolist() == [*plain_ids(text), 1] and offsets.tolist() == [0, len(ids)]


def test_counts_and_scores_bigrams_across_batch_boundaries(
    spark, monkeypatch, tokenizer
):
    docs = documents(spark, list(enumerate(TEXTS.values()))).selectExpr(
        "*", "doc_id = 0 AS is_target"
    )

    def fit_and_score():
        models = ModelPair.fit(docs, "is_target", tokenizer)
        return sort_rows(models.bigrams.collect()), sort_rows(
            models.score(docs, frequent_bigrams=50).collect()
        )

    expected = fit_and_score()
    patch_small_chunk_sizes(monkeypatch)
    assert fit_and_score() == expected
