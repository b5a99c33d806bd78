"""Find and redact passwords, keys and tokens.

Each rule's regex is compiled to a Boolean trigram query. A task indexes its texts one segment at a time,
intersects the posting lists, and runs each regex only on the candidate texts, so additional rules cost almost
nothing. A rule without a required trigram runs on all texts. No shuffle is needed.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from tickloom.llm.batches import WorkerCache, text_batch_udf
from tickloom.llm.trigram_index import NUM_TRIGRAMS, Postings, TrigramIndex
from tickloom.llm.trigram_queries import any_of, regex_to_trigram_query
from tickloom.operators.joins import lookup_join
from tickloom.sources.scratch import materialize_with_stats


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost non-overlapping matches of ``pattern``, compiled with ``re.ASCII``.

    ``group`` is the capture group holding the secret. Secrets with fewer than ``shortest`` characters are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, shortest=12),
    SecretRule("access", r"AKIA[A-Z0-9]+", shortest=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Credential formats documented by standards or providers.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[\sA-Za-z0-9+/=]*(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]*"),
    SecretRule("bearer", r"(?i)\bbearer ([\w.~+/-]+=*)", 1, 20),
    SecretRule("url_password", r"://[^\s:/@]*:([^\s/@]+)@", 1, 3),
    SecretRule("github", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
)

RULES = BASE_RULES + FORMAT_RULES

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class _SecretMatch(NamedTuple):
    start: int
    rule: int
    end: int
    secret: tuple[int, int]


class _SecretScanner:
    def __init__(self, rules: list[dict]):
        self._rules = [SecretRule(**fields) for fields in rules]
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in self._rules]
        self._queries = [regex_to_trigram_query(rule.pattern) for rule in self._rules]
        self._wanted = np.zeros(NUM_TRIGRAMS, bool)
        self._wanted[
            [trigram for query in self._queries for trigram in query.trigrams]
        ] = True

    def hits(self, texts: pa.Array) -> list[list[_SecretMatch]]:
        postings = Postings(texts, self._wanted)
        strings = texts.to_pylist()
        hits_by_row = [[] for _ in strings]
        for rule_index, (rule, pattern, query) in enumerate(
            zip(self._rules, self._patterns, self._queries)
        ):
            for row in (
                postings.candidates(query).tolist()
                if query.parts
                else range(len(strings))
            ):
                for match in pattern.finditer(strings[row]):
                    if match.end(rule.group) - match.start(rule.group) >= rule.shortest:
                        hits_by_row[row].append(
                            _SecretMatch(
                                match.start(),
                                rule_index,
                                match.end(),
                                match.span(rule.group),
                            )
                        )
        return list(map(sorted, hits_by_row))

    def spans(self, texts: pa.Array) -> pa.Array:
        kinds = [rule.kind for rule in self._rules]
        return pa.array(
            [
                [(kinds[hit.rule], hit.start, hit.end) for hit in hits]
                for hits in self.hits(texts)
            ],
            _SPANS_TYPE,
        )

    def redacted(self, texts: pa.Array, mask: str) -> pa.Array:
        def redact_text(text: str, hits: list[_SecretMatch]) -> str:
            unmasked_parts, cursor = [], 0
            for start, end in sorted(hit.secret for hit in hits):
                if start >= cursor:
                    unmasked_parts.append(text[cursor:start])
                cursor = max(cursor, end)
            return mask.join([*unmasked_parts, text[cursor:]])

        return pa.array(
            map(redact_text, texts.to_pylist(), self.hits(texts)), pa.string()
        )


def _scanner(docs: DataFrame, rules: Sequence[SecretRule]) -> WorkerCache:
    for rule in rules:
        if (
            not 0 <= rule.group <= re.compile(rule.pattern, re.ASCII).groups
            or rule.shortest < 1
        ):
            raise ValueError(
                f"the secret of {rule.kind} must be a group of its pattern, of at least one character"
            )
    return WorkerCache(
        docs.sparkSession, _SecretScanner, [vars(rule) for rule in rules]
    )


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``), sorted by start, then rule order.

    A span covers the full match, as zero-based code point offsets with an exclusive end. Spans of different kinds may
    overlap. Texts are never truncated; null and empty texts have no spans. Rows are processed independently, so null
    ids and duplicate rows pass through. Other columns are ignored, and empty input returns no rows.
    """
    scanner = _scanner(docs, rules)
    span_type = "struct<kind: string, start: bigint, end: bigint>"
    spans = text_batch_udf(
        lambda texts: scanner.get().spans(texts), f"array<{span_type}>", "text"
    )
    return docs.select(col("doc_id").cast("bigint"), spans.alias("spans"))


def rescan_secrets(
    docs: DataFrame, index: TrigramIndex, rules: Sequence[SecretRule]
) -> DataFrame:
    """Scan with new rules, prefiltering by the stored ``index``, and return the `scan_secrets` rows that have spans."""
    query = any_of(regex_to_trigram_query(rule.pattern) for rule in rules)
    if query.parts:
        # Wrap the id in a struct to make the join null-safe.
        join_key = struct(col("doc_id").cast("bigint").alias("doc_id")).alias("key")
        candidates = materialize_with_stats(index.candidates(query)).select(join_key)
        docs = lookup_join(
            docs.select(join_key, "doc_id", "text"), candidates, "key", "left_semi"
        )
    return scan_secrets(docs, rules).filter("size(spans) > 0")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``mask``. Null texts and other columns are preserved."""
    scanner = _scanner(docs, rules)
    redacted = text_batch_udf(
        lambda texts: scanner.get().redacted(texts, mask), "string", "text"
    )
    return docs.withColumn("text", when(isnotnull("text"), redacted))
