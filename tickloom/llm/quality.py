"""Quality filters that compare a text's character and common-word distributions with those of its language.

One reference profile per language is fitted on the whole corpus. Each text's character-class and common-word
histograms are compared with the best-matching profile using Jensen-Shannon distance. All-caps text, symbol-heavy
text, tables and keyword lists are far from every profile.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    struct,
)

from tickloom.llm.batches import make_struct_array, tally, split_batches_by_bytes
from tickloom.llm.heavy_hitters import find_heavy_hitters
from tickloom.llm.rows import filter_kept_rows, sanitize_text
from tickloom.llm.tag_blocks import ShardedLanguageModel, broadcast_model_udf
from tickloom.llm.text_profile import CHARACTER_CLASSES, TextProfile, compute_histograms
from tickloom.sources.scratch import written

# Frequencies are accumulated as integers so that sums do not depend on aggregation order: this weight is split
# across a text's words, and the square root of each class frequency is quantized to this many levels.
_WEIGHT_OF_A_TEXT, _LEVELS = 1 << 20, 200

_QUALITY_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, reference string, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters. Distances range from 0 to 1.

    The base rules reject a text with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of
    its words in repeated trigrams. A histogram is checked only if it has at least ``min_chars`` or ``min_words``
    observations, and its threshold is relaxed by ``noise`` times the divergence expected from sampling error.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_chars: int = 200
    max_class_distance: float = 0.25
    max_word_distance: float = 0.33
    noise: float = 1.5
    common_words: int = 24

    def base_failed(self, profile: TextProfile) -> np.ndarray:
        word_counts = profile.words.counts
        return (word_counts < self.min_words) | (
            100 * profile.repeated_words > self.max_repeat_percent * word_counts
        )

    def too_far(
        self,
        distances: np.ndarray,
        counts: np.ndarray,
        threshold: float,
        min_observations: int,
    ) -> np.ndarray:
        observations = counts.sum(axis=1)
        sampling_error = (counts.shape[1] - 1) / (
            8 * np.log(2) * np.maximum(observations, 1)
        )
        return (observations >= min_observations) & (
            distances**2 > threshold**2 + self.noise * sampling_error
        )


@dataclass(frozen=True)
class ReferenceProfile:
    """A language's typical frequencies of character classes and common ``words``, with a last bin for other words."""

    language: str
    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


ReferenceProfiles = (
    list[ReferenceProfile] | ShardedLanguageModel[list[ReferenceProfile]]
)


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 distance of each row of counts from the reference distribution, or NaN for an empty row."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    totals = counts.sum(axis=1)
    probs = counts / np.maximum(totals, 1)[:, None]
    divergence = (
        entropy((probs + reference) / 2) - (entropy(probs) + entropy(reference)) / 2
    )
    return np.where(totals > 0, np.sqrt(divergence.clip(0, 1)), np.nan)


def fit_reference_profiles(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    block_size: int = 1000,
    max_candidates: int = 1024,
) -> ReferenceProfiles:
    """Fit one reference profile per ``lang`` on the texts that pass the base rules. A null ``lang`` becomes ``und``.

    Texts are weighted equally so that long ones do not dominate. Class frequencies are medians, which are robust to
    a minority of low-quality texts. Ties between words are broken alphabetically. The number of languages is
    unbounded: above ``block_size``, the profiles stay in a table and are loaded one block at a time, with the same
    results. Each task shuffles only its top ``max_candidates`` words per language. The profiles are still exact,
    because any language that needs more candidates is scanned again.
    """

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            part
            for batch in split_batches_by_bytes(batches)
            for part in _weights(batch, rules)
        )

    lang = sanitize_text(coalesce(col("lang").cast("string"), lit("und")))
    texts_df = docs.select(lang.alias("lang"), sanitize_text().alias("text"))
    # Only words are truncated to the top k; every level of a character class is retained.
    top_k_by_kind = {
        "word": rules.common_words,
        "total": 1,
        **dict.fromkeys(CHARACTER_CLASSES, _LEVELS + 1),
    }
    top_items_df = find_heavy_hitters(
        texts_df, compute_weights, top_k_by_kind, max_candidates
    )
    entries = array_sort(collect_list(struct("kind", "rank", "item", "weight"))).alias(
        "entries"
    )

    def load_profiles(df: DataFrame) -> list[ReferenceProfile]:
        return [_build_reference_profile(*row) for row in sorted(df.collect())]

    return ShardedLanguageModel(
        written(top_items_df.groupBy("lang").agg(entries), "references"),
        block_size,
        load_profiles,
    ).or_single()


def _weights(batch: pa.RecordBatch, rules: QualityRules) -> Iterator[pa.RecordBatch]:
    """Yield, per language, each word's summed weight, the total word weight, and text counts per class and level."""
    profile = TextProfile(batch["text"])
    encoded_langs = batch["lang"].dictionary_encode()
    is_valid = ~rules.base_failed(profile) & (profile.words.counts > 0)
    lang_ids = np.where(is_valid, encoded_langs.indices.to_numpy(), -1)
    word_weights = np.ceil(_WEIGHT_OF_A_TEXT / np.maximum(profile.words.counts, 1))
    is_nonempty_term = pc.binary_length(profile.terms).to_numpy() > 0
    for lang_id in np.unique(lang_ids[is_valid]).tolist():
        lang_mask = lang_ids == lang_id
        term_weights = profile.term_weights(word_weights * lang_mask)
        term_ids = np.flatnonzero(term_weights * is_nonempty_term)
        class_counts = profile.class_counts[lang_mask]
        stats = {
            "word": (profile.terms.take(term_ids), term_weights[term_ids]),
            "total": (["words"], [term_weights.sum()]),
        }
        levels = np.rint(
            _LEVELS * np.sqrt(class_counts.T / class_counts.sum(axis=1))
        ).astype(np.int64)
        stats.update(zip(CHARACTER_CLASSES, map(tally, levels)))
        for kind, (items, weights) in stats.items():
            labels = [
                pa.repeat(label, len(items))
                for label in (encoded_langs.dictionary[lang_id].as_py(), kind)
            ]
            columns = [*labels, pa.array(items).cast(pa.string()), pa.array(weights)]
            yield pa.record_batch(columns, ["lang", "kind", "item", "weight"])


def _build_reference_profile(language: str, entries: list[Row]) -> ReferenceProfile:
    def get_weights(kind: str) -> dict[str, int]:
        return {entry.item: entry.weight for entry in entries if entry.kind == kind}

    def median_frequency(char_class: str) -> float:
        levels, text_counts = zip(
            *sorted(
                (int(level), count) for level, count in get_weights(char_class).items()
            )
        )
        return (
            levels[
                np.searchsorted(np.cumsum(text_counts), sum(text_counts) / 2, "right")
            ]
            ** 2
        )

    class_medians = np.array(
        [median_frequency(char_class) for char_class in CHARACTER_CLASSES]
    )
    word_weights = get_weights("word")
    total = get_weights("total")["words"]
    word_shares = (
        np.array([*word_weights.values(), total - sum(word_weights.values())]) / total
    )
    return ReferenceProfile(
        language,
        class_medians / max(class_medians.sum(), 1),
        list(word_weights),
        word_shares,
    )


def evaluate_texts(
    texts: pa.Array, references: list[ReferenceProfile], rules: QualityRules
) -> pa.Array:
    """Compute the `assess_quality` result columns for one batch of texts."""
    profile = TextProfile(texts)
    base_failed = rules.base_failed(profile)
    class_counts = profile.class_counts
    vocabulary = pa.array(
        sorted({word for reference in references for word in reference.words}),
        pa.string(),
    )
    term_ids = (
        pc.index_in(profile.terms, vocabulary)
        .fill_null(-1)
        .to_numpy()[profile.words.indices]
    )
    row_ids = profile.rows[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]

    nearest = np.full(len(texts), len(references))
    is_outlier = np.zeros(len(texts), bool)
    distances = np.full((2, len(texts)), np.inf)
    for index, reference in enumerate(references):
        oov_bin = len(reference.words)
        bins = (
            pc.index_in(vocabulary, pa.array(reference.words, pa.string()))
            .fill_null(oov_bin)
            .to_numpy()
        )
        word_counts = compute_histograms(
            row_ids, bins[term_ids], (len(texts), oov_bin + 1)
        )
        word_counts[:, oov_bin] = profile.words.counts - word_counts[:, :oov_bin].sum(
            axis=1
        )
        class_distance = jensen_shannon_distance(class_counts, reference.class_shares)
        word_distance = jensen_shannon_distance(word_counts, reference.word_shares)
        exceeds_threshold = rules.too_far(
            class_distance, class_counts, rules.max_class_distance, rules.min_chars
        )
        exceeds_threshold |= rules.too_far(
            word_distance, word_counts, rules.max_word_distance, rules.min_words
        )
        is_closer = class_distance + word_distance < distances.sum(axis=0)
        nearest[is_closer], is_outlier[is_closer] = index, exceeds_threshold[is_closer]
        distances[:, is_closer] = class_distance[is_closer], word_distance[is_closer]

    return make_struct_array(
        n_words=profile.words.counts,
        word_chars=profile.word_chars(),
        n_symbols=class_counts[:, CHARACTER_CLASSES.index("symbol")],
        n_dup_lines=profile.duplicate_lines(),
        n_repeat_words=profile.repeated_words,
        base_failed=base_failed,
        kept=~base_failed & ~is_outlier,
        reference=pa.array(
            [*(reference.language for reference in references), None], pa.string()
        ).take(nearest),
        class_distance=pa.array(distances[0], mask=np.isinf(distances[0])),
        word_distance=pa.array(distances[1], mask=np.isinf(distances[1])),
    )


def assess_quality(
    docs: DataFrame, references: ReferenceProfiles, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, base counts, ``base_failed``, ``kept``, nearest ``reference`` and both distances.

    Each text is compared with its nearest profile (the first one on ties), so a wrong or missing language tag cannot
    cause a clean text to be rejected. Texts are never truncated. A null or empty text has no words, fails the base
    rules and has null distances. Without profiles, only the base rules apply. Rows are evaluated independently, so
    null ids and duplicate rows pass through. Other columns are ignored, and empty input returns no rows.
    """
    evaluated_df, result = _evaluate_docs(docs, references, rules)
    return evaluated_df.select(
        col("doc_id").cast("bigint"), result.alias("verdict")
    ).select("doc_id", "verdict.*")


def keep_good(
    docs: DataFrame, references: ReferenceProfiles, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all columns. Avoids a shuffle if the profiles fit one block."""
    evaluated_df, result = _evaluate_docs(docs, references, rules)
    if isinstance(references, ShardedLanguageModel):
        return filter_kept_rows(docs, evaluated_df.withColumn("kept", result["kept"]))
    return docs.filter(result["kept"])


def _evaluate_docs(
    docs: DataFrame, references: ReferenceProfiles, rules: QualityRules
) -> tuple[DataFrame, Column]:
    """Return a DataFrame and its result column. The DataFrame is ``docs``, or the per-block results if sharded."""

    def evaluate_batch(profiles: list[ReferenceProfile], texts: pa.Array) -> pa.Array:
        return evaluate_texts(texts, profiles, rules)

    if not isinstance(references, ShardedLanguageModel):
        return (
            docs,
            broadcast_model_udf(
                docs.sparkSession, references, evaluate_batch, _QUALITY_RESULT_SCHEMA
            )[0],
        )
    merge_sql = "if(next.class_distance + next.word_distance < best.class_distance + best.word_distance, next, best)"
    nearest_result = expr(
        f"aggregate(verdicts, get(verdicts, 0), (best, next) -> {merge_sql})"
    )
    return (
        references.verdicts(docs, evaluate_batch, _QUALITY_RESULT_SCHEMA),
        nearest_result,
    )
