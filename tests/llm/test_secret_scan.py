"""Compare secret scanning with plain regex matching. All credentials here are fake."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, prose
from tickloom.llm.queries import secret_report
from tickloom.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    RULES,
    SecretRule,
    redact_secrets,
    rescan_secrets,
    scan_secrets,
)
from tickloom.llm.trigram_index import Postings, TrigramIndex
from tickloom.llm.trigram_queries import MATCH_ALL, regex_to_trigram_query

EXAMPLES = {
    "assign": "'Api_Key' : \"not-a-real-key\"",
    "access": "AKIA" + "X" * 16,
    "hex": "0f" * 8,
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----",
    "jwt": ".".join(["eyJ" + "x" * 8] * 2 + ["sig"]),
    "bearer": "Bearer " + "x" * 20,
    "url_password": "https://someone:made-up@example.org",
    "github": "ghp_" + "x" * 36,
    "gitlab": "glpat-" + "x" * 20,
    "slack": "xoxb-" + "x" * 10,
    "google": "AIza" + "x" * 35,
    "stripe": "sk_live_" + "x" * 16,
}
NEAR_MISSES = [
    "token=secret: abcdefghijklm",
    "ſecret=abcdefghijklm",
    "AKIA" + "X" * 13,
    "a" * 15,
    "token\t=" * 3,
]


def make_rows_with_secrets():
    rng = random.Random(1)
    fragments = [
        *EXAMPLES.values(),
        *NEAR_MISSES,
        "é\U0001f600",
        "TOKEN=",
        " ",
        "\n",
        prose(1, 9),
    ]
    random_rows = [
        (100 + n, "".join(rng.choices(fragments, k=rng.randint(1, 6))))
        for n in range(600)
    ]
    # The access key spans the boundary between two index windows.
    long_text = "z" * ((1 << 21) + (1 << 18) - 2) + EXAMPLES["access"]
    return [
        *make_edge_case_rows(),
        *random_rows,
        (None, EXAMPLES["slack"]),
        *[(8, EXAMPLES["jwt"])] * 2,
        (9, long_text),
    ]


def reference_secret_spans(text, rules=RULES):
    matches = [
        (match.start(), rule_idx, match.end())
        for rule_idx, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.shortest
    ]
    return [
        (rules[rule_idx].kind, start, end) for start, rule_idx, end in sorted(matches)
    ]


def test_spans_match_full_scan_with_all_rules(spark):
    rows = make_rows_with_secrets()
    actual = scan_secrets(documents(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(
        (row[0], reference_secret_spans(row[1])) for row in rows
    )
    assert {span.kind for row in actual for span in row.spans} == EXAMPLES.keys()


def test_report_counts_and_hashes_base_spans(spark, medium_data, tmp_path):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    texts = pq.read_table(f"{medium_data}/documents.parquet")["text"].to_pylist() + [
        r[1] for r in make_rows_with_secrets()
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    reference_rules = [*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]+", shortest=16)]
    for row, text in zip(
        secret_report(spark, str(tmp_path)).sort("doc_id").collect(), texts, strict=True
    ):
        base_spans = reference_secret_spans(text, reference_rules)
        counts = [
            sum(kind == rule.kind for kind, _, _ in base_spans)
            for rule in reference_rules
        ]
        assert row[1:] == (
            *counts,
            hashlib.sha256(format_spans(base_spans).encode()).hexdigest(),
            format_spans(reference_secret_spans(text)),
        )


def test_only_hex_rule_needs_full_scan_and_trigram_queries_prune_other_texts():
    assert [
        rule.kind for rule in RULES if regex_to_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    postings = Postings(
        pa.array(
            [*EXAMPLES.values(), *(prose(seed) for seed in range(50)), "AK", "IA", ""]
        )
    )
    for rule_idx, rule in enumerate(RULES):
        assert rule.kind == "hex" or postings.candidates(
            regex_to_trigram_query(rule.pattern)
        ).tolist() == [rule_idx]


PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "é",
            "ab",
            "Bca",
            "abca",
            "[ab]",
            "[a-c]",
            "[^a]",
            ".",
            r"\b",
            "(?!c)",
            "(?<=a)",
        ]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map(lambda pair: "({}|{})".format(*pair)),
        st.tuples(
            inner, st.sampled_from(["?", "*+", "++", "{2}", "{1,3}?", "{4}"])
        ).map(lambda p: "(?:%s)%s" % p),
        inner.map("(?i:{})".format),
    ),
    max_leaves=8,
)
TEXTS = [
    "".join(
        random.Random(n).choices(["a", "B", "b", "c", "é", "ab", "Bca", " "], k=n % 9)
    )
    for n in range(1500)
]
POSTINGS = Postings(pa.array(TEXTS))


@settings(max_examples=400, deadline=None)
@given(PATTERNS)
def test_trigram_query_has_no_false_negatives(pattern):
    query = regex_to_trigram_query(pattern)
    regex = re.compile(pattern, re.ASCII)
    if query != MATCH_ALL:
        assert {
            row_idx for row_idx, text in enumerate(TEXTS) if regex.search(text)
        } <= set(POSTINGS.candidates(query))


def test_persisted_index_supports_new_rules(spark, tmp_path):
    rows = make_rows_with_secrets()
    docs = documents(spark, rows)
    index = TrigramIndex.write(docs, str(tmp_path / "index"))
    candidate_ids = {
        row.doc_id
        for row in index.candidates(regex_to_trigram_query("glpat-")).collect()
    }
    assert candidate_ids == {row[0] for row in rows if "glpat-" in (row[1] or "")}
    for rules in (FORMAT_RULES, BASE_RULES):
        expected = [
            (row[0], spans)
            for row in rows
            if (spans := reference_secret_spans(row[1], rules))
        ]
        assert sort_rows(rescan_secrets(docs, index, rules).collect()) == sort_rows(
            expected
        )


def test_redaction_masks_only_secrets_and_preserves_other_columns(spark):
    docs = documents(
        spark,
        [
            (1, f"é token = \"x{'0f' * 8}x\", {EXAMPLES['url_password']}"),
            (2, None),
            (3, ""),
        ],
    )
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    expected_text = 'é token = "[SECRET]", https://someone:[SECRET]@example.org'
    assert sort_rows(redacted.select("doc_id", "text").collect()) == [
        (1, expected_text),
        (2, None),
        (3, ""),
    ]


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
    assert scan_secrets(documents(spark, [(1, "text")]), []).collect() == [(1, [])]
    with pytest.raises(ValueError, match="group"):
        scan_secrets(documents(spark, []), [SecretRule("odd", "abc", group=1)])
