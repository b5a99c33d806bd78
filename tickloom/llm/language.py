"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

from tickloom.llm.batches import (
    get_bytes_and_offsets,
    offsets_of,
    find_run_starts,
    make_struct_array,
    tally,
    split_batches_by_bytes,
)
from tickloom.llm.rows import filter_kept_rows, sanitize_text
from tickloom.llm.tag_blocks import ShardedLanguageModel, broadcast_model_udf
from tickloom.sources.scratch import written

UNDETERMINED = "und"

# Maximum number of cells in one bucket-by-language matrix: 64 MB to broadcast, and twice that in a counting task.
MAX_CELLS = 1 << 24

# Features are extracted in windows of this many characters, regardless of text length.
_WINDOW_SIZE = 1 << 15
_SEPARATOR_PATTERN = r"[^\pL\pM]{2,}|[^\pL\pM ]"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_PREDICTION_SCHEMA = "lang_pred string, score double"


def _windows(texts: pa.Array, overlap: int) -> Iterator[np.ndarray]:
    """Yield windows of code points from the concatenated texts, each extending ``overlap`` into the next window."""
    (remaining_bytes, _), size = get_bytes_and_offsets(texts), _WINDOW_SIZE + overlap
    while len(remaining_bytes):
        # The slice holds enough characters at any UTF-8 width, so a truncated trailing character can be ignored.
        characters = str(remaining_bytes[: 4 * size].data, "utf-8", "ignore")[:size]
        yield np.frombuffer(characters.encode("utf-32-le"), np.uint32)
        remaining_bytes = remaining_bytes[len(characters[:_WINDOW_SIZE].encode()) :]


@dataclass(frozen=True)
class NgramFeatures:
    """Lowercased character n-grams of every length up to ``longest``, hashed into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 16

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.bits <= 17:
            raise ValueError(
                "n-grams need a length of at least 1, and buckets 1 to 17 bits"
            )

    def counts(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the sparse text-by-bucket count matrix in batches of (row, bucket, count), each sorted by row.

        Digits, punctuation and markup carry little language signal, so everything between words is collapsed to a
        single space. Each text is also padded with a space at both ends.
        """
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _SEPARATOR_PATTERN, " "
        )
        empty, space = pa.array(["", " "], normalized.type)
        normalized = pc.binary_join_element_wise(empty, normalized, empty, space)
        offsets = offsets_of(pc.utf8_length(normalized).to_numpy())
        for start, window in zip(
            range(0, offsets[-1], _WINDOW_SIZE), _windows(normalized, self.longest - 1)
        ):
            first_row = int(np.searchsorted(offsets, start, "right")) - 1
            lengths = np.diff(offsets[first_row:].clip(start, start + len(window)))
            row_bits = np.repeat(
                np.arange(len(lengths), dtype=np.uint32) << self.bits, lengths
            )
            hashes = np.ones(len(window), np.uint32)
            cell_keys = []
            for shift in range(min(self.longest, len(window))):
                size = min(_WINDOW_SIZE, len(window) - shift)
                hashes = (
                    hashes[:size] + window[shift : shift + size]
                ) * _HASH_MULTIPLIER
                cell_keys.append(
                    (row_bits[:size] | hashes >> 32 - self.bits)[
                        row_bits[:size] == row_bits[shift : shift + size]
                    ]
                )
            unique_keys, counts = tally(np.concatenate(cell_keys))
            yield (unique_keys >> self.bits) + first_row, unique_keys & (
                1 << self.bits
            ) - 1, counts


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes language classifier.

    ``log_probabilities`` has one row per language and one column per bucket. Priors are unnormalized document counts.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    features: NgramFeatures

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        features: NgramFeatures = NgramFeatures(),
        smoothing: float = 0.01,
        cells: int = MAX_CELLS,
    ) -> "LanguageModel | TagBlocks[LanguageModel]":
        """Fit a model on the full text of every row with a non-null ``lang``. Duplicate rows are counted each time.

        ``smoothing`` is the fraction of each language's probability mass that is spread uniformly over the buckets.
        Because it is a fraction, an unseen n-gram has the same penalty in every language, regardless of the amount of
        training text. Any number of language tags is supported. If the matrix would exceed ``cells`` entries, the
        model is sharded, which does not change its predictions.
        """
        num_buckets = 1 << features.bits
        max_languages = max(1, cells >> features.bits)

        def flush(counts_by_lang: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
            while counts_by_lang:
                lang, counts = counts_by_lang.popitem()
                nonzero_buckets = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(nonzero_buckets)),
                        "bucket": nonzero_buckets,
                        "count": counts[nonzero_buckets],
                    }
                )

        # An extra bucket holds the document count.
        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts_by_lang = defaultdict(lambda: np.zeros(num_buckets + 1, np.int64))
            for batch in split_batches_by_bytes(batches):
                for lang in batch["lang"].unique().to_pylist():
                    texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                    counts_by_lang[lang][num_buckets] += len(texts)
                    for _, columns, counts in features.counts(texts):
                        np.add.at(counts_by_lang[lang], columns, counts)
                    if len(counts_by_lang) == max_languages:
                        yield from flush(counts_by_lang)
            yield from flush(counts_by_lang)

        def build_model(ngram_counts: DataFrame) -> "LanguageModel":
            sparse_counts = (
                ngram_counts.groupBy("lang")
                .agg(collect_list(struct("bucket", "count")))
                .toArrow()
                .sort_by("lang")
            )
            log_probs = np.empty((len(sparse_counts), num_buckets), np.float32)
            doc_counts = np.empty(len(sparse_counts))
            for lang_index, bucket_counts in enumerate(sparse_counts[1]):
                counts = np.bincount(*bucket_counts.values.flatten())
                log_probs[lang_index] = np.log(
                    (1 - smoothing) * counts[:-1] / counts[:-1].sum()
                    + smoothing / num_buckets
                )
                doc_counts[lang_index] = counts[-1]
            return cls(
                sparse_counts["lang"].to_pylist(),
                np.log(doc_counts),
                log_probs,
                features,
            )

        labelled_docs = docs.filter("lang IS NOT NULL").select(
            sanitize_text("lang").alias("lang"), sanitize_text().alias("text")
        )
        partial_counts = labelled_docs.filter("text <> ''").mapInArrow(
            count_ngrams, "lang string, bucket bigint, count bigint"
        )
        total_counts = partial_counts.groupBy("lang", "bucket").agg(
            F.sum("count").alias("count")
        )
        return ShardedLanguageModel(
            written(total_counts, "n-grams"), max_languages, build_model
        ).or_single()

    def __bool__(self) -> bool:
        """Return whether the model was trained on at least one language."""
        return bool(self.languages)

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred`` and ``score`` for a batch of texts."""
        lang_pred, score, _ = self.weigh(texts).flatten()
        return make_struct_array(lang_pred=lang_pred, score=score)

    def weigh(self, texts: pa.Array) -> pa.Array:
        """Like `classify`, but also return the predicted language's log ``joint`` probability for comparing shards."""
        if not self.languages:
            zeros = np.zeros(len(texts))
            return make_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)), score=zeros, joint=zeros
            )
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        for rows, columns, counts in self.features.counts(texts):
            row_starts = find_run_starts(rows)
            columns = columns.astype(np.intp)
            counts = counts.astype(np.float32)
            for log_likelihood, weights in zip(log_likelihoods, self.log_probabilities):
                log_likelihood[rows[row_starts]] += np.add.reduceat(
                    weights[columns] * counts, row_starts, dtype=np.float64
                )
        # Each character appears in this many n-grams, which naive Bayes would otherwise treat as independent evidence.
        ngrams_per_char = self.features.longest * (self.features.longest + 1) / 2
        log_joint = log_likelihoods / ngrams_per_char + self.log_priors[:, None]
        score = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        lang_pred = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(has_letters, log_joint.argmax(axis=0), len(log_joint))
        )
        return make_struct_array(
            lang_pred=lang_pred, score=score * has_letters, joint=log_joint.max(axis=0)
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel | ShardedLanguageModel
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (the posterior probability) for each row.

    Each text is classified as a whole. Null texts and texts without letters get ``und`` with score 0, as do all texts
    if the model has no languages. Ties go to the language that sorts first. Null ids and duplicate rows pass through.
    Other columns are ignored, and empty input returns no rows.
    """
    df, prediction = _predict_languages(docs, model)
    return df.select(col("doc_id").cast("bigint"), prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel | ShardedLanguageModel,
    min_score: float = 0.65,
    languages: list[str] | None = None,
) -> DataFrame:
    """Return the rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    All columns are preserved. By default, any language known to the model is accepted.
    """
    df, prediction = _predict_languages(docs, model)
    keep_condition = (prediction["lang_pred"] != UNDETERMINED) & (
        prediction["score"] >= min_score
    )
    keep_condition = (
        keep_condition & prediction["lang_pred"].isin(languages)
        if languages
        else keep_condition
    )
    return (
        filter_kept_rows(docs, df.withColumn("kept", keep_condition))
        if isinstance(model, ShardedLanguageModel)
        else docs.filter(keep_condition)
    )


def _predict_languages(
    docs: DataFrame, model: LanguageModel | ShardedLanguageModel
) -> tuple[DataFrame, Column]:
    """Return a DataFrame and the prediction column to evaluate on it.

    The DataFrame is ``docs`` itself or, for a sharded model, the per-shard predictions.
    """
    if not isinstance(model, ShardedLanguageModel):
        return (
            docs,
            broadcast_model_udf(
                docs.sparkSession, model, LanguageModel.classify, _PREDICTION_SCHEMA
            )[0],
        )
    shard_predictions = model.verdicts(
        docs, LanguageModel.weigh, f"{_PREDICTION_SCHEMA}, joint double"
    )
    best_prediction = expr(
        "verdicts[array_position(verdicts.joint, array_max(verdicts.joint)) - 1]"
    )
    normalizer_sql = "aggregate(verdicts, 0D, (total, block) -> total + try_divide(exp(block.joint - best.joint), block.score))"
    return shard_predictions.withColumn("best", best_prediction), expr(
        f"struct(best.lang_pred, nvl(1 / {normalizer_sql}, 0) AS score)"
    )
