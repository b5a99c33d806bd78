import pytest

import corpus_pipeline
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, prose
from tickloom.sources.filesystem import FileSystem
from tickloom.sources.scratch import workspace, written


def test_each_stage_drops_only_expected_rows(spark):
    clean_rows = [
        (100 + n, prose(100 + n, language=language), language)
        for n, language in enumerate(["aa", "bb"] * 10)
    ]
    # One synthetic row for each stage to drop. The numeric text passes the quality stage because it is its own reference.
    bad_row_by_stage = {
        "quality_rules": (201, prose(201).replace(" ", "%%% "), "aa"),
        "language_id": (202, " ".join(map(str, range(500))), None),
        "exact_dedup": (203, prose(100).replace(", ", ","), "aa"),
        "near_dedup": (204, f"{prose(102)} and a little more", "aa"),
    }
    remaining = make_edge_case_rows() + clean_rows + list(bad_row_by_stage.values())
    docs = documents(spark, remaining)
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, ""), name)
        remaining = [
            row
            for row in remaining
            if row != bad_row_by_stage[name] and len((row[1] or "").split()) >= 50
        ]
        remaining = list(set(remaining)) if name == "exact_dedup" else remaining
        assert docs.dtypes == input_dtypes and sort_rows(
            row[:3] for row in docs.collect()
        ) == sort_rows(remaining), name

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert sort_rows(row[:1] for row in packed if row.piece == 0) == sort_rows(
        row[:1] for row in remaining
    )


def test_empty_input_runs_all_stages_and_leaves_only_stage_outputs(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    with workspace(spark) as scratch_dir:
        assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
        output_names = [
            name.split("-")[0]
            for name in FileSystem(spark, scratch_dir).children(scratch_dir)
        ]
    assert output_names == sorted(name for name, _ in corpus_pipeline.STAGES)


@pytest.mark.parametrize(
    "stage, ids",
    [
        (corpus_pipeline.language_id, [None, -4, 5, 5, 5, 6, 6, 7, 2**62]),
        (corpus_pipeline.exact_dedup, [None, -4, 3, 5, 6, 6, 7, 2**62]),
        (corpus_pipeline.near_dedup, [None, None, -4, 1, 2, 3, 5, 6, 6, 7, 2**62]),
        (
            corpus_pipeline.best_fit_packing,
            [None, None, -4, 1, 2, 3, 5, 5, 5, 6, 6, 7, 2**62],
        ),
    ],
)
def test_standalone_stage_handles_unfiltered_edge_case_rows(spark, stage, ids):
    actual = stage(spark, documents(spark, make_edge_case_rows()), "").collect()
    assert sort_rows(
        row[:1] for row in actual if not row.asDict().get("piece")
    ) == list(zip(ids))


def test_language_stage_handles_more_tags_than_fit_in_one_matrix(spark):
    rows = [(i, chr(0x4E00 + i) * 9, f"tag {i}") for i in range(300)]
    filtered_df = corpus_pipeline.language_id(
        spark, documents(spark, [*rows, rows[0], (300, "42", "tag 0")]), ""
    )
    assert sort_rows(row[:3] for row in filtered_df.collect()) == [rows[0], *rows]


def test_training_set_contains_tokens_of_retained_documents(spark, tmp_path, plain_ids):
    clean_texts = {doc_id: prose(doc_id) for doc_id in range(12)}
    documents(
        spark, [*clean_texts.items(), (20, clean_texts[0]), (21, None)]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.write_training_set(spark, str(tmp_path), str(tmp_path / "out"))
    docs_df, sequences_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}.parquet")
        for name in ("documents", "sequences")
    )
    assert dict(docs_df.select("doc_id", "text").collect()) == clean_texts
    actual = {
        segment.doc_id: memoryview(sequence.ids)
        .cast("I")[segment.offset : segment.offset + segment.length]
        .tolist()
        for sequence in sequences_df.collect()
        for segment in sequence.segments
    }
    assert actual == {
        doc_id: [*plain_ids(text), 0] for doc_id, text in clean_texts.items()
    }
