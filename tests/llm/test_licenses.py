import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    ascii_lower,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
)
from tickloom.llm.license_texts import BASE_PHRASES, NOTICES
from tickloom.llm.licenses import ChainingConfig, LicenseScanner, scan_licenses
from tickloom.llm.queries import license_report
from tickloom.llm.suffix_automaton import SuffixAutomaton

tokens = st.lists(st.integers(0, 2), max_size=12)


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_license_spans(text):
    (result,) = LicenseScanner(BASE_PHRASES, NOTICES, ChainingConfig())(
        pa.array([text])
    ).to_pylist()
    return result["spans"]


@settings(deadline=None, database=None)
@given(st.lists(tokens, max_size=4), tokens)
def test_matching_statistics_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        expected = {
            (seq_idx, pos): size
            for seq_idx, sequence in enumerate(sequences)
            for pos in range(1, len(sequence) + 1)
            for size in range(1, min(pos, end) + 1)
            if sequence[pos - size : pos] == text[end - size : end]
        }
        assert length == max(expected.values(), default=0)
        assert automaton.matches(state, length, 1) == expected


def test_edited_notice_is_chained_into_one_span():
    notice = (
        NOTICES["mit"][1]
        .replace("any person", "every human being")
        .replace("merge, publish,", "")
    )
    (span,) = find_license_spans(f"{prose(1, 30)} {notice} {prose(2, 30)}")
    assert (span["label"], span["start"], span["end"]) == (
        "mit",
        30,
        30 + len(split_words(notice)),
    )
    assert span["coverage"] == pytest.approx(
        1 - 4 / len(split_words(NOTICES["mit"][1]))
    )


def test_finds_every_occurrence_of_each_template():
    for label, notices in NOTICES.items():
        for notice in notices:
            size = len(split_words(notice))
            full_spans = [
                span
                for span in find_license_spans(f"{notice}\n{notice}")
                if span["end"] - span["start"] == size
            ]
            assert full_spans == [
                dict(label=label, base=False, start=pos, end=pos + size, coverage=1)
                for pos in (0, size)
            ]


def test_ignores_distant_or_out_of_order_fragments():
    words = split_words(NOTICES["mit"][1])
    first = " ".join(words[: len(words) // 2])
    second = " ".join(words[len(words) // 2 :])
    assert (
        find_license_spans(f"{first} {prose(1, 100)} {second}")
        == find_license_spans(f"{second} {first}")
        == []
    )


def test_finds_all_base_phrases_in_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (10, "MIT-license, mit_LICENSE; the GNU Lesser General\nPublic  License"),
        (11, "submit license mit licenses émit license mit\u00a0license apache"),
        (12, "license public license"),
        (13, f"{prose(1, 30_000)} Apache License"),
    ]
    expected = []
    for doc_id, text, *_ in rows:
        words = split_words(text)
        phrases = (
            (pos, " ".join(words[pos : pos + size]))
            for pos in range(len(words))
            for size in (2, 3)
        )
        matches = {
            (pos, BASE_PHRASES[phrase])
            for pos, phrase in phrases
            if phrase in BASE_PHRASES
        }
        expected.append((doc_id, len(words), sorted(matches)))
    actual = scan_licenses(documents(spark, rows)).collect()
    base_matches = [
        (*row[:2], [(span.start, span.label) for span in row.spans if span.base])
        for row in actual
    ]
    assert sort_rows(base_matches) == sort_rows(expected)
    assert {span.label for row in actual if row.doc_id == 10 for span in row.spans} == {
        "mit",
        "gpl",
        "lgpl",
    }
    assert scan_licenses(documents(spark, [])).collect() == []


def test_report_scores_full_notice_higher_than_license_name(spark, tmp_path):
    notice = NOTICES["gpl"][-1]
    texts = [None, "under the MIT license", f"{prose(1, 20)} {notice}"]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = license_report(spark, str(tmp_path)).sort("doc_id").collect()
    size = len(split_words(notice))
    assert [(row.labels, row.score) for row in actual] == [
        ("", 0),
        ("mit", 0.2),
        ("gpl", size / (size + 8)),
    ]
