"""Synthetic texts and pure-Python reference implementations shared across tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "ka lo mi ru ta ne so vi".split(),
    "bb": "sch ung ei ber tz ä pf orn".split(),
    "cc": "да не го ли ст вы ра же".split(),
}

# Possible input column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = "row_key kept score node group copies n_words ids length offset part document row tokens position".split()

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})


def prose(seed: int, num_words: int = 200, language: str = "aa") -> str:
    """Generate sentences of synthetic words. One-syllable words serve as the language's stop words."""
    rng = random.Random(f"{language}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 3, 4, 5])))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0] for word in words
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null ids, texts and tags, blank and very long texts, duplicates, and one id with two texts."""
    return [
        (1, None, "aa"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "aa"),
        (None, prose(1), "aa"),
        (None, None, None),
        (
            -4,
            "İstanbul ẞ ΟΔΟΣ e\u0301 \U0001f600\u00a0x\u2028y\x00z\x1c \u0085 <|endoftext|> 日本語 \u088f1",
            "aa",
        ),
        *[(5, prose(2), "aa")] * 3,
        (6, prose(3), "aa"),
        (6, prose(4, language="bb"), "bb"),
        (2**62, prose(5, 40_000), "aa"),
        (7, "x" * 9_000, "aa"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 2
) -> DataFrame:
    """Build a DataFrame from (id, text, optional language tag) tuples, adding columns with conflicting names."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    docs = spark.createDataFrame(
        table, "doc_id bigint, text string, lang string"
    ).coalesce(num_partitions)
    return docs.withColumns(
        {name: lit("unrelated") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
