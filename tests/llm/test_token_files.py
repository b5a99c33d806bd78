import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, prose
from tickloom.llm.queries import WORD_TOKENIZER, token_file_index
from tickloom.llm.token_files import StorageLayout, TokenFiles
from tickloom.llm.tokens import TextEncoder, resolve_tokenizer_path

ROWS = [(1000 - i, prose(i)) for i in range(300)] + make_edge_case_rows()


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    path = resolve_tokenizer_path(request.param)
    return TextEncoder(
        Path(path).read_text(encoding="utf-8"), end_id=1
    ), Tokenizer.from_file(path)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("aΣ's1.\u0301 \t\n\x0b\x85\xa0")
            | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    encoder, reference = encoders
    ids, offsets = encoder(pa.array(texts))
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_cache_overflow_does_not_change_token_ids(tokenizer, plain_ids, monkeypatch):
    monkeypatch.setattr("tickloom.llm.tokens.CACHE_BYTES", 8_000)
    encoder = TextEncoder(Path(tokenizer).read_text(encoding="utf-8"), end_id=1)
    for text in (prose(i % 7) for i in range(20)):
        assert encoder(pa.array([text]))[0].tolist() == [*plain_ids(text), 1]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def files(request, spark, tokenizer, tmp_path_factory):
    layout = StorageLayout(request.param, row_group_bytes=8 << 10, page_bytes=1 << 10)
    return TokenFiles.write(
        documents(spark, ROWS),
        str(tmp_path_factory.mktemp(request.param)),
        tokenizer,
        1,
        layout,
    )


def test_round_trip_returns_all_rows_ordered_by_doc_id(files, plain_ids):
    actual = files.documents().orderBy("start").collect()
    expected = sort_rows((doc_id, [*plain_ids(text), 1]) for doc_id, text, *_ in ROWS)
    assert sort_rows((row.doc_id, row.ids) for row in actual) == expected
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in expected]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )


def test_reads_arbitrary_token_ranges(files):
    table = pa.concat_tables(
        map(pq.read_table, sorted(Path(files.path).glob("documents/*.parquet")))
    )
    stream = [token for ids in table["ids"].to_pylist() for token in ids]
    for start, stop in [
        (0, 1),
        (700, 60_000),
        (len(stream) - 5, len(stream) + 5),
        (9, 9),
    ]:
        actual = files.between(start, stop).orderBy("start").collect()
        assert [token for row in actual for token in row.ids] == stream[start:stop]


def test_files_have_configured_encoding_row_groups_and_page_indexes(files):
    expected_encoding = (
        "RLE_DICTIONARY"
        if "dictionary" in Path(files.path).name
        else "DELTA_BINARY_PACKED"
    )
    footers = [
        pq.read_metadata(path) for path in Path(files.path).glob("documents/*.parquet")
    ]
    assert sum(footer.num_row_groups for footer in footers) > 2 * len(footers)
    for footer in footers:
        doc_id = footer.row_group(0).column(1)
        ids = footer.row_group(0).column(4)
        assert (
            expected_encoding in ids.encodings
            and "DELTA_BINARY_PACKED" in doc_id.encodings
        )
        assert doc_id.has_column_index and ids.has_offset_index


def test_reads_use_predicate_pushdown_and_column_pruning(files, configure):
    def get_scan_node(df):
        return df._jdf.queryExecution().executedPlan().collectLeaves().head()

    configure("spark.sql.adaptive.enabled", "false")
    filtered_df = files.documents().filter("doc_id = 850")
    assert len(filtered_df.collect()) == 1
    assert get_scan_node(filtered_df).metrics().apply("numOutputRows").value() < 20
    assert "ids" not in get_scan_node(files.metadata()).schema().catalogString()


def test_write_accepts_empty_input_and_rejects_overwrite(spark, tokenizer, tmp_path):
    empty_files = TokenFiles.write(documents(spark, []), str(tmp_path), tokenizer, 1)
    assert (
        empty_files.documents().collect() == empty_files.between(0, 9).collect() == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        TokenFiles.write(documents(spark, []), str(tmp_path), tokenizer, 1)


def test_token_file_index_reports_offsets_and_checksums(spark, small_data, plain_ids):
    expected, start = [], 0
    for doc in (
        pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*plain_ids(doc["text"]), 1], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sort_rows(token_file_index(spark, small_data).collect()) == expected
