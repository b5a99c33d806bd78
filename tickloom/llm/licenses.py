"""Detect license names and notices, including modified ones, in a single pass over each text and without a shuffle.

All templates share one word-level suffix automaton. Streaming a text through it gives, at each word, the longest
sequence that ends there and occurs in a template. Long matches that appear in the same order in the text and a
template are chained, and a chain that covers enough of its template is reported as a span.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm.batches import (
    WorkerCache,
    Words,
    get_bytes_and_offsets,
    from_bytes,
    lots,
    text_batch_udf,
    make_struct_array,
)
from tickloom.llm.license_texts import BASE_PHRASES, NOTICES
from tickloom.llm.suffix_automaton import SuffixAutomaton

# Byte translation table: lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps the rest to a space.
_WORD_BYTE_TABLE = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower(),
    np.uint8,
)

_SPAN_TYPE = pa.struct(
    {
        "label": pa.string(),
        "base": pa.bool_(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
    }
)
_RESULT_SCHEMA = "n_words bigint, spans array<struct<label string, base boolean, start bigint, end bigint, coverage double>>"


@dataclass(frozen=True)
class ChainingConfig:
    """Parameters for chaining matches.

    Matches of at least ``shortest`` words are chained across gaps of up to ``gap`` words in the text and template. A
    chain is reported if it covers at least the ``coverage`` fraction of the template. Templates shorter than twice
    ``shortest`` must match in full.
    """

    shortest: int = 4
    gap: int = 30
    coverage: float = 0.6


class _Match(NamedTuple):
    """A match of ``length`` words ending at word offset ``end`` in the text and ``template_end`` in a template."""

    end: int
    template_end: int
    length: int


class _Chain(NamedTuple):
    covered: int
    start: int
    last: _Match


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = BASE_PHRASES,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    chaining: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the detected license ``spans`` for each row.

    Each span has ``label``, ``base``, ``start``, ``end`` and ``coverage``. Words are runs of ASCII letters, digits and
    non-ASCII characters, indexed from 0; ASCII letters match case-insensitively. Every occurrence of one of the
    ``phrases`` yields a span flagged as ``base``. Texts of any length are scanned in full. A null or empty text has no
    words and no spans. Rows are processed independently, so null ids and duplicate rows pass through. Other columns
    are ignored, and empty input returns no rows.
    """
    scanner_cache = WorkerCache(
        docs.sparkSession, lambda: LicenseScanner(phrases, notices, chaining)
    )
    scan_result = text_batch_udf(
        lambda texts: scanner_cache.get()(texts), _RESULT_SCHEMA, "text"
    )
    return docs.select(col("doc_id").cast("bigint"), scan_result.alias("found")).select(
        "doc_id", "found.*"
    )


def _words(texts: pa.Array) -> Words:
    data, offsets = get_bytes_and_offsets(texts)
    return Words.of(from_bytes(_WORD_BYTE_TABLE[data], offsets, pa.string()))


def _iter_values(values: np.ndarray) -> Iterator[int]:
    return itertools.chain.from_iterable(
        values[batch_slice].tolist() for batch_slice in lots(len(values))
    )


class LicenseScanner:
    """Scans batches of texts using a suffix automaton built from license templates."""

    def __init__(
        self,
        phrases: Mapping[str, str],
        notices: Mapping[str, Sequence[str]],
        chaining: ChainingConfig,
    ):
        templates = [(label, True, text) for text, label in phrases.items()]
        templates += [
            (label, False, text) for label, texts in notices.items() for text in texts
        ]
        words = _words(pa.array([text for *_, text in templates], pa.string()))
        if not templates or not words.counts.all():
            raise ValueError("there must be templates, and each must have a word")
        self._kinds = [
            {"label": label, "base": is_base} for label, is_base, _ in templates
        ]
        self._sizes = words.counts.tolist()
        self._vocabulary = words.distinct
        self._chaining = chaining
        self._shortest = min(chaining.shortest, *self._sizes)
        self._automaton = SuffixAutomaton(
            tokens.tolist() for tokens in np.split(words.indices, words.offsets[1:-1])
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        tokens = (
            pc.index_in(words.distinct, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.indices]
        )
        # An out-of-vocabulary word resets the automaton, so only the first in each run of them is needed.
        positions = np.flatnonzero((tokens >= 0) | (np.roll(tokens, 1) >= 0))
        positions_by_text = np.split(
            positions, np.searchsorted(positions, words.offsets[1:-1])
        )
        spans = [
            sorted(
                self._spans(
                    _iter_values(tokens[text_positions]),
                    _iter_values(text_positions - text_offset),
                ),
                key=lambda span: span["start"],
            )
            for text_positions, text_offset in zip(positions_by_text, words.offsets)
        ]
        return make_struct_array(
            n_words=words.counts, spans=pa.array(spans, pa.list_(_SPAN_TYPE))
        )

    def _spans(self, tokens: Iterable[int], positions: Iterable[int]) -> Iterator[dict]:
        # Key matches by their start in the text and template, so an extended match overwrites its shorter prefix.
        maximal_matches: dict[int, dict[tuple[int, int], _Match]] = defaultdict(dict)
        for position, (state, length) in zip(
            positions, self._automaton.matching_statistics(tokens)
        ):
            if length >= self._shortest:
                for (
                    template_id,
                    template_end,
                ), match_length in self._automaton.matches(
                    state, length, self._shortest
                ).items():
                    if match_length >= min(
                        self._chaining.shortest, self._sizes[template_id]
                    ):
                        maximal_matches[template_id][
                            position - match_length, template_end - match_length
                        ] = _Match(position + 1, template_end, match_length)

        for template_id, matches_by_start in sorted(maximal_matches.items()):
            template_length, matches = self._sizes[template_id], sorted(
                matches_by_start.values()
            )
            if (
                self._kinds[template_id]["base"]
                or template_length < 2 * self._chaining.shortest
            ):
                chains = [
                    _Chain(template_length, match.end - template_length, match)
                    for match in matches
                    if match.length == template_length
                ]
            else:
                chains = _select_best_chains(
                    matches,
                    self._chaining.gap,
                    self._chaining.coverage * template_length,
                )
            for covered, start, last_match in chains:
                yield {
                    **self._kinds[template_id],
                    "start": start,
                    "end": last_match.end,
                    "coverage": covered / template_length,
                }


def _select_best_chains(
    matches: list[_Match], max_gap: int, min_covered: float
) -> list[_Chain]:
    """Return the chains that cover the most template words (at least ``min_covered``) and do not overlap in the text."""
    chains: list[_Chain] = []
    for match in matches:
        best_chain = _Chain(match.length, match.end - match.length, match)
        for covered, start, last_match in reversed(chains):
            text_distance = match.end - last_match.end
            template_distance = match.template_end - last_match.template_end
            if text_distance > match.length + max_gap:
                break
            if text_distance > 0 and 0 < template_distance <= match.length + max_gap:
                best_chain = max(
                    best_chain,
                    _Chain(
                        covered + min(match.length, text_distance, template_distance),
                        start,
                        match,
                    ),
                )
        chains.append(best_chain)

    selected: list[_Chain] = []
    for chain in (chain for chain in chains if chain.covered >= min_covered):
        while (
            selected
            and chain.start < selected[-1].last.end
            and chain.covered > selected[-1].covered
        ):
            selected.pop()
        if not selected or chain.start >= selected[-1].last.end:
            selected.append(chain)
    return selected
