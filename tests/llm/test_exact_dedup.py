import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    split_words,
)
from tickloom.llm import exact_dedup
from tickloom.llm.exact_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tickloom.llm.groups import with_group_totals

LONG_TEXT = prose(5, 40_000)
ROWS = make_edge_case_rows() + [
    (10, prose(2).replace(" ", "\t ")),
    (11, prose(2).replace(" ", "\r\n")),
    (12, prose(2).upper()),
    (13, prose(2).replace(" ", "\u00a0")),
    (14, prose(1)),
    (15, f"{LONG_TEXT} "),
    (16, f"{LONG_TEXT}."),
    (17, "x" * 8_999),
    (18, prose(3) + prose(8)),
    (19, prose(8) + prose(3)),
    *((100 + i, "many copies") for i in range(60)),
]


def reference_duplicate_groups(rows):
    groups, result = defaultdict(list), []
    for doc_id, text, *_ in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    for normalized_text, members in groups.items():
        ids, digest = [member[-1] for member in sorted(members)], hashlib.sha256(
            normalized_text.encode()
        ).hexdigest()
        result += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return sort_rows(result)


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(8, 64, 3), ChunkingConfig(hash_bits=1)],
    ids=["default", "small", "clashing hashes"],
)
def test_duplicate_groups_match_full_text_comparison(spark, chunking):
    actual = (
        find_exact_duplicates(documents(spark, ROWS), chunking)
        .drop("row_key")
        .collect()
    )
    assert sort_rows(actual) == reference_duplicate_groups(ROWS)


def test_compares_only_chunks_with_duplicate_hashes(spark, monkeypatch):
    compared = []
    original_with_variants = exact_dedup._with_variants

    def spy_with_variants(hashed_df, chunks_df):
        compared.extend(row.chunk for row in chunks_df.collect())
        return original_with_variants(hashed_df, chunks_df)

    monkeypatch.setattr(exact_dedup, "_with_variants", spy_with_variants)
    rows = [(i, f"text {i % 480}") for i in range(500)]
    assert sort_rows(
        find_exact_duplicates(documents(spark, rows)).drop("row_key").collect()
    ) == reference_duplicate_groups(rows)
    assert (
        all(compared.count(f"text{i}") == 2 for i in range(20)) and len(compared) < 60
    )


@pytest.mark.parametrize("language", ["aa", "cc"])
def test_chunk_boundaries_are_content_defined(spark, language):
    text = prose(1, 3_000, language)
    chunking = ChunkingConfig(32, 1024, 6)
    chunk_cols = (
        chunking.chunks(lit(value)) for value in (text, f"a new beginning {text}")
    )
    original, shifted = spark.range(1).select(*chunk_cols).first()
    assert "".join(original).encode("latin-1") == text.encode()
    assert len(original) > 50 and all(
        32 <= len(chunk) <= 1024 for chunk in original[:-1]
    )
    assert len(set(original) - set(shifted)) <= 4


@pytest.mark.parametrize(
    "broadcast_bytes", [-1, 1 << 20], ids=["shuffled", "broadcast"]
)
def test_dedup_keeps_one_row_per_group_and_preserves_schema(
    spark, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sort_rows(row[:1] for row in deduped_df.collect()) == [
        row[:1] for row in reference_duplicate_groups(ROWS) if row[3]
    ]


def test_dedup_avoids_sort_and_shuffle_with_few_duplicates(spark, tmp_path, capsys):
    documents(spark, [(1, "a b"), (2, "ab"), (3, "c")]).write.parquet(
        str(tmp_path / "docs")
    )
    deduped_df = drop_exact_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    deduped_df.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan and "hashpartitioning" not in plan
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]


def test_dedup_breaks_ties_by_remaining_columns(spark):
    deduped_df = drop_exact_duplicates(
        documents(
            spark, [(1, "a", "cc"), (1, "a", "aa"), (1, "a", "bb"), (2, "a", "aa")]
        )
    )
    assert [row[:3] for row in deduped_df.collect()] == [(1, "a", "aa")]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_skewed_group_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(9_000).selectExpr("id", "if(id < 8000, 0, id) AS key")
    totals_df = with_group_totals(skewed_df, "key", ["id"], {"size": (F.sum, lit(1))})
    partition_stats = (
        totals_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("size"))
        .collect()
    )
    assert all(count < 2_500 and size == 8_000 for _, count, size in partition_stats)
