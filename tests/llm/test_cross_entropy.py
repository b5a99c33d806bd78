import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from math import log2

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, prose
from tickloom.llm.cross_entropy import ModelPair, mark_targets
from tickloom.llm.queries import cross_entropy_scores, read_corpus
from tickloom.llm.tokens import get_vocabulary_size

ROWS = make_edge_case_rows() + [
    (10 + n, prose(n, language=language), language)
    for n, language in enumerate(["aa", "bb"] * 15)
]
HELD_OUT_ROWS = [
    (100 + n, prose(100 + n, language=language), language)
    for n, language in enumerate(["aa", "bb", "cc"] * 3)
]


@pytest.fixture(scope="module")
def scores(spark, tokenizer):
    models = ModelPair.fit(
        documents(spark, ROWS), col("lang") == "bb", tokenizer, prior=10
    )
    scores_df = models.score(
        documents(spark, ROWS + HELD_OUT_ROWS),
        shard_bigrams=900,
        cell_tokens=10_000,
        frequent_bigrams=100,
    )
    return {row.doc_id: row for row in scores_df.collect()}


@pytest.fixture(scope="module")
def plain_scorer(tokenizer, plain_ids):
    vocab_size = get_vocabulary_size(tokenizer) + 1

    def extract_bigrams(texts):
        return [
            bigram for text in texts for bigram in pairwise([-1, *plain_ids(text), -1])
        ]

    def build_loss_fn(texts, target_total, prior):
        counts = Counter(extract_bigrams(texts))
        unigrams = Counter(second for _, second in counts.elements())
        scale = target_total / counts.total()
        return lambda a, b: -log2(
            (
                scale * counts[a, b]
                + prior * (scale * unigrams[b] + 1) / (target_total + vocab_size)
            )
            / (scale * unigrams[a] + prior)
        )

    def fit(target_texts, corpus, prior):
        loss_fns = [
            build_loss_fn(texts, len(extract_bigrams(target_texts)), prior)
            for texts in (target_texts, corpus)
        ]

        def score(texts):
            bigrams = extract_bigrams(texts)
            target, background = (
                sum(loss_fn(*bigram) for bigram in bigrams) / len(bigrams)
                for loss_fn in loss_fns
            )
            return pytest.approx(
                (len(bigrams), target, background, target - background), abs=1e-5
            )

        return score

    return fit


def test_sharded_scores_match_reference(scores, plain_scorer):
    score = plain_scorer(
        [text for _, text, language in ROWS if language == "bb"],
        [row[1] for row in ROWS],
        10,
    )
    texts_by_id = defaultdict(list)
    for doc_id, text, _ in ROWS + HELD_OUT_ROWS:
        texts_by_id[doc_id].append(text)
    assert {doc_id: row[1:] for doc_id, row in scores.items()} == {
        key: score(texts) for key, texts in texts_by_id.items()
    }


def test_query_scores_each_document_out_of_fold(spark, small_data, plain_scorer):
    texts = dict(read_corpus(spark, small_data).select("doc_id", "text").collect())
    target_ids = {
        row.doc_id
        for row in read_corpus(spark, small_data, "labels")
        .filter("quality = 1")
        .collect()
    }
    actual = {
        row.doc_id: row[1:] for row in cross_entropy_scores(spark, small_data).collect()
    }
    even_fold = {
        doc_id for doc_id, text in texts.items() if zlib.crc32(text.encode()) % 2 == 0
    }
    for train_ids in (even_fold, texts.keys() - even_fold):
        score = plain_scorer(
            [texts[key] for key in train_ids & target_ids],
            [texts[key] for key in train_ids],
            100,
        )
        assert all(
            actual[doc_id] == score([texts[doc_id]])
            for doc_id in texts.keys() - train_ids
        )


def test_held_out_target_texts_score_lowest(scores):
    ranked = sorted(HELD_OUT_ROWS, key=lambda row: scores[row[0]].score)
    assert [language for *_, language in ranked[:3]] == ["bb"] * 3


def test_scores_are_zero_without_training_data(spark, tokenizer):
    models = ModelPair.fit(documents(spark, []), lit(True), tokenizer)
    assert models.score(documents(spark, [])).collect() == []
    assert {
        row.score for row in models.score(documents(spark, HELD_OUT_ROWS)).collect()
    } == {0}


@pytest.mark.parametrize("broadcast_ids", [1, 10])
def test_mark_targets_flags_each_row_once_regardless_of_broadcast_threshold(
    spark, broadcast_ids
):
    marked_df = mark_targets(
        documents(spark, make_edge_case_rows()),
        documents(spark, [(5,), (5,), (None,), (99,)]),
        broadcast_ids,
    )
    assert sort_rows(marked_df.drop("text").collect()) == sort_rows(
        (row[0], row[0] == 5) for row in make_edge_case_rows()
    )
