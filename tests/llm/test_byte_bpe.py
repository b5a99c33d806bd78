import base64
import hashlib
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken

from tests.llm.corpus import documents, sort_rows, make_edge_case_rows
from tickloom.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, Chunks
from tickloom.llm.queries import BYTE_RANKS, byte_bpe_round_trip
from tickloom.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="module")
def one_pass():
    lines = Path(resolve_tokenizer_path(BYTE_RANKS)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec(spark):
    return ByteBpe(spark, resolve_tokenizer_path(BYTE_RANKS))


def assert_round_trip(spark, codec, one_pass, rows, chunks):
    actual = codec.encode(documents(spark, rows), chunks, and_decode=True).collect()
    assert sort_rows(actual) == sort_rows(
        (id_, one_pass(text or ""), (text or "").encode()) for id_, text, *_ in rows
    )


def test_edge_cases_match_single_pass_encoding_and_round_trip(spark, codec, one_pass):
    assert_round_trip(
        spark,
        codec,
        one_pass,
        make_edge_case_rows() + make_edge_case_rows()[-2:],
        Chunks(),
    )


@pytest.mark.parametrize(
    "chunks", [Chunks(4, 4), Chunks(11, 6), Chunks(40, 16)], ids=str
)
def test_encoding_is_independent_of_chunk_boundaries(spark, codec, one_pass, chunks):
    fragments = [
        "'ll",
        "'re",
        "'s",
        "'",
        "l",
        "a",
        " ",
        "  ",
        "\n",
        "7",
        "!",
        "é",
        "\U0001f600",
        "\u088f",
    ]
    fragments += ["b" * 50, " " * 45]
    rng = random.Random(chunks.stride)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for doc_id in range(250)
    ]
    assert_round_trip(spark, codec, one_pass, rows + [(None, rows[1][1])] * 2, chunks)


def test_decode_returns_raw_bytes_for_partial_characters(spark, codec, one_pass):
    ids = one_pass("\U0001f600")
    ids_df = spark.createDataFrame(
        [(0, ids[:1]), (1, ids[1:]), (2, None), (3, [None])],
        "place int, ids array<int>",
    )
    head, tail, *decoded_nulls = (
        data
        for _, data in sort_rows(ids_df.select("place", codec.decode("ids")).collect())
    )
    assert head and tail and head + tail == "\U0001f600".encode()
    assert decoded_nulls == [b"", b""]


def test_encode_returns_only_ids_by_default_and_handles_empty_input(
    spark, codec, one_pass
):
    assert sort_rows(codec.encode(documents(spark, [(1, "some text")])).collect()) == [
        (1, one_pass("some text"))
    ]
    assert codec.encode(documents(spark, [])).collect() == []


def test_round_trip_query_returns_expected_digests(spark, small_data, one_pass):
    expected = []
    for doc in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        ids = one_pass(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sort_rows(byte_bpe_round_trip(spark, small_data).collect()) == sorted(
        expected
    )
