"""Score documents by cross-entropy difference (Moore and Lewis, "Intelligent Selection of Language Model Training
Data", 2010): their loss under a target-domain model minus their loss under a background model of the whole corpus.

Both are bigram models with the same tokenizer vocabulary and smoothing. The background counts are scaled to the size
of the target, so neither model benefits from having more training data.

Bigram counts grow with the corpus, so they are kept in a DataFrame. A bounded number of the most frequent bigrams is
broadcast and scored map-side. The rest are encoded as postings, which list the occurrences of each bigram, and are
shuffled to the shard that holds their counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, expr
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.functions.columns import ColumnOrName, column
from tickloom.llm.batches import (
    WorkerCache,
    lots,
    offsets_of,
    find_run_starts,
    sum_by_key,
    tally,
    split_batches_by_bytes,
)
from tickloom.llm.rows import sanitize_text
from tickloom.llm.tokens import TextEncoder, get_vocabulary_size
from tickloom.operators.skew import spread
from tickloom.sources.scratch import written

# Bigrams are deduplicated within each slice of texts, so larger slices produce smaller postings.
_SLICE_BYTES = 4 << 20

# Number of bits a posting uses for its document's row index within the slice.
_ROW_BITS = 16

# Sentinel shard for postings that are already scored. Their three arrays hold each document's token count and two losses.
_SCORED_SHARD_ID = -1

_POSTINGS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        **dict.fromkeys(["steps", "counts", "rows"], pa.binary()),
    }
)
_LOSSES_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "n_tokens", "target", "background"], pa.int64())
)

# Fixed-point units per bit. Losses are summed as integers so the result does not depend on summation order.
_FIXED_POINT_SCALE = 1 << 20


def mark_targets(
    docs: DataFrame, targets: DataFrame, broadcast_threshold: int = 1_000_000
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``is_target``, which is true if the id appears in ``targets``.

    Uses a broadcast join for up to ``broadcast_threshold`` distinct ids. The texts are only shuffled above that.
    """
    target_ids = written(
        targets.selectExpr("doc_id", "true AS is_target").distinct(), "targets"
    )
    target_ids = (
        broadcast(target_ids)
        if target_ids.count() <= broadcast_threshold
        else target_ids
    )
    return (
        docs.select("doc_id", "text")
        .join(target_ids, "doc_id", "left")
        .fillna(False, "is_target")
    )


@dataclass(frozen=True)
class ModelPair:
    """The target and background bigram models.

    ``bigrams`` has ``bigram``, encoded as ``first * size + second`` where ``size`` is the number of token ids, and
    its ``target`` and ``background`` counts. ``unigrams`` has the same two counts by fold and token id. The last id
    marks both the start and the end of a text. In the second of two folds, ``first`` is offset by ``size``.
    """

    encoder: WorkerCache
    bigrams: DataFrame
    unigrams: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        is_target: ColumnOrName,
        tokenizer: str,
        prior: float = 100.0,
        cross_fit: bool = False,
    ) -> "ModelPair":
        """Fit the background model on all texts and the target model on those where ``is_target`` is true.

        Texts are not truncated, and duplicate rows are counted each time. Each context is smoothed with ``prior``
        pseudo-counts that follow the model's unigram distribution. To score the training texts themselves, set
        ``cross_fit``: the corpus is then split into two folds by a hash of the text, and each text is scored by the
        fold that contains neither it nor its duplicates.
        """
        vocab_size = get_vocabulary_size(tokenizer) + 1
        n_folds = 2 if cross_fit else 1
        encoder = TextEncoder.per_worker(docs.sparkSession, tokenizer, vocab_size - 1)

        def count_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
                target_mask = batch["wanted"].to_numpy(zero_copy_only=False)
                for bigrams, lengths in _bigrams(encoder.get(), batch, vocab_size):
                    flagged_bigrams, frequencies = tally(
                        2 * bigrams + np.repeat(target_mask, lengths)
                    )
                    yield pa.record_batch(
                        {
                            "bigram": flagged_bigrams >> 1,
                            "target": frequencies * (flagged_bigrams & 1),
                            "background": frequencies,
                        }
                    )

        texts = docs.select(
            column(is_target).eqNullSafe(True).alias("wanted"),
            *_text_and_fold_columns(n_folds, 0),
        )
        schema = "bigram bigint, target bigint, background bigint"
        partial_counts = texts.mapInArrow(
            lambda batches: sum_by_key(count_bigrams(batches), ["bigram"]), schema
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("target", "background")]
        bigrams = written(partial_counts.groupBy("bigram").agg(*sum_exprs), "bigrams")

        # Every token starts exactly one bigram, so the per-context totals are also the unigram counts.
        token_ids, *counts = (
            bigrams.groupBy(expr(f"bigram DIV {vocab_size}"))
            .agg(*sum_exprs)
            .toArrow()
            .columns
        )
        unigrams = np.zeros((2, n_folds * vocab_size), np.int64)
        unigrams[:, token_ids.to_numpy()] = counts
        return cls(encoder, bigrams, unigrams.reshape(2, n_folds, vocab_size), prior)

    def score(
        self,
        docs: DataFrame,
        shard_bigrams: int = 1 << 18,
        cell_tokens: int = 1 << 22,
        frequent_bigrams: int = 1 << 20,
    ) -> DataFrame:
        """Return ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` for each ``doc_id``.

        Losses are in bits per token. The score is the target loss minus the background loss, so lower means closer to
        the target. ``n_tokens`` includes the end-of-text token, which is the only token of a null or empty text. Rows
        with the same id, including null, are aggregated. Without any target text, both models are uniform and every
        score is 0. Texts are never truncated. Other columns are ignored, and empty input produces no rows.

        Each task receives one shard of about ``shard_bigrams`` counts and, if ``docs`` is no larger than the training
        corpus, postings for about ``cell_tokens`` tokens. At most ``frequent_bigrams`` bigrams are broadcast.
        """
        encoder = self.encoder
        prior = self.prior
        vocab_size = self.unigrams.shape[2]
        unigrams_bc = docs.sparkSession.sparkContext.broadcast(self.unigrams)
        n_shards = max(1, math.ceil(self.bigrams.count() / shard_bigrams))
        n_salts = max(1, math.ceil(self.unigrams[1].sum() / n_shards / cell_tokens))

        frequent_bc = docs.sparkSession.sparkContext.broadcast(
            self._most_frequent(frequent_bigrams)
        )

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
                for start in range(0, len(batch), 1 << _ROW_BITS):
                    batch_slice = batch.slice(start, 1 << _ROW_BITS)
                    for bigrams, lengths in _bigrams(
                        encoder.get(), batch_slice, vocab_size
                    ):
                        rows = _build_postings(
                            batch_slice["doc_id"],
                            bigrams,
                            lengths,
                            n_shards,
                            *frequent_bc.value,
                        )
                        yield pa.RecordBatch.from_pylist(list(rows), _POSTINGS_SCHEMA)

        def score_postings(postings: pa.Table, counts: pa.Table) -> pa.Table:
            return _compute_shard_losses(
                postings, _ShardLosses(counts, unigrams_bc.value, prior)
            )

        texts = docs.select(
            col("doc_id").cast("bigint"),
            *_text_and_fold_columns(self.unigrams.shape[1], 1),
        )
        postings = texts.mapInArrow(emit_postings, from_arrow_schema(_POSTINGS_SCHEMA))
        postings = postings.selectExpr(
            "*", f"pmod(xxhash64(doc_ids, counts), {n_salts}) AS lot"
        )
        cogroup_key_exprs = (
            f"bigram % {n_shards} AS shard",
            f"explode(sequence(0L, {n_salts - 1})) AS lot",
        )
        replicated_counts = spread(self.bigrams, "bigram").selectExpr(
            "*", *cogroup_key_exprs
        )
        cogrouped = postings.groupBy("shard", "lot").cogroup(
            replicated_counts.groupBy("shard", "lot")
        )
        n_tokens = F.sum("n_tokens")
        target_sum = F.sum("target")
        background_sum = F.sum("background")
        return (
            cogrouped.applyInArrow(score_postings, from_arrow_schema(_LOSSES_SCHEMA))
            .groupBy("doc_id")
            .agg(
                n_tokens.alias("n_tokens"),
                (target_sum / n_tokens / _FIXED_POINT_SCALE).alias("target_loss"),
                (background_sum / n_tokens / _FIXED_POINT_SCALE).alias(
                    "background_loss"
                ),
                ((target_sum - background_sum) / n_tokens / _FIXED_POINT_SCALE).alias(
                    "score"
                ),
            )
        )

    def _most_frequent(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``most`` of the most frequent bigrams, sorted by id, and their losses.

        A frequency histogram is computed first, so no more than ``most`` bigrams are collected to the driver.
        """
        frequency_bucket = expr("floor(4 * log2(background))")
        histogram = sorted(
            self.bigrams.groupBy(frequency_bucket).count().collect(), reverse=True
        )
        top_buckets = [
            row[0]
            for row, total in zip(histogram, accumulate(row[1] for row in histogram))
            if total <= most
        ]
        counts = self.bigrams.where(frequency_bucket.isin(top_buckets)).toArrow()
        bigrams = np.sort(counts["bigram"].to_numpy())
        return bigrams, _ShardLosses(counts, self.unigrams, self.prior).losses(
            bigrams
        ).astype(np.int32)


class _ShardLosses:
    """Computes target and background losses for the bigrams of one shard."""

    def __init__(self, counts: pa.Table, unigrams: np.ndarray, prior: float):
        counts = counts.sort_by("bigram")
        self._bigrams = np.append(counts["bigram"].to_numpy(), np.iinfo(np.int64).max)
        self._counts = np.array(
            [np.append(counts[name].to_numpy(), 0) for name in ("target", "background")]
        )
        # The axes are model, fold and token id.
        target_tokens, _ = totals = unigrams.sum(axis=2, keepdims=True)
        self._scale = target_tokens / np.maximum(totals, 1)
        self._contexts = unigrams * self._scale + prior
        self._pseudo_counts = (
            prior * (unigrams * self._scale + 1) / (target_tokens + unigrams.shape[2])
        )

    def losses(self, bigrams: np.ndarray) -> np.ndarray:
        """Return fixed-point losses with one row per model and one column per bigram."""
        indices = np.searchsorted(self._bigrams, bigrams)
        vocab_size = self._contexts.shape[2]
        fold = bigrams // vocab_size**2
        first = bigrams // vocab_size % vocab_size
        second = bigrams % vocab_size
        counts = (
            self._counts[:, indices]
            * (self._bigrams[indices] == bigrams)
            * self._scale[:, fold, 0]
        )
        probabilities = (
            counts + self._pseudo_counts[:, fold, second]
        ) / self._contexts[:, fold, first]
        return np.rint(-np.log2(probabilities) * _FIXED_POINT_SCALE)


def _text_and_fold_columns(n_folds: int, step: int) -> list[Column]:
    """Return the untruncated, sanitized ``text`` and its hash-based ``fold``, offset by ``step``."""
    return [
        sanitize_text().alias("text"),
        ((crc32(sanitize_text()) + step) % n_folds).alias("fold"),
    ]


def _bigrams(
    encoder: TextEncoder, texts: pa.RecordBatch, vocab_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk of tokens, yield the bigram ending at each token and the number of tokens per text."""
    token_ids, offsets = encoder(texts["text"])
    for chunk in lots(len(token_ids)):
        lengths = np.diff(offsets.clip(chunk.start, chunk.stop))
        # Each text's end token doubles as the next text's start token, wrapping around from the last to the first.
        contexts = np.repeat(
            texts["fold"].to_numpy() * vocab_size, lengths
        ) + np.append(token_ids[chunk.start - 1], token_ids[chunk][:-1])
        yield contexts * vocab_size + token_ids[chunk], lengths


def _build_postings(
    doc_ids: pa.Array,
    bigrams: np.ndarray,
    lengths: np.ndarray,
    n_shards: int,
    frequent_bigrams: np.ndarray,
    losses: np.ndarray,
) -> Iterator[dict]:
    """Yield one row per shard: sorted bigrams delta-encoded as ``steps``, their ``counts`` and the ``rows`` they occur in.

    The ``frequent_bigrams`` have precomputed ``losses``, so they are instead summed per document in one extra row.
    """
    # Pack the bigram into the high bits and the document into the low bits, so one integer sort orders by both.
    sorted_keys = np.sort(
        (bigrams << _ROW_BITS) + np.repeat(np.arange(len(lengths)), lengths)
    )
    starts = find_run_starts(sorted_keys >> _ROW_BITS)
    rows = sorted_keys & (1 << _ROW_BITS) - 1
    distinct_bigrams = sorted_keys[starts] >> _ROW_BITS
    counts = np.diff(starts, append=len(sorted_keys))
    lookup_indices = np.searchsorted(frequent_bigrams, distinct_bigrams)
    is_frequent = np.append(frequent_bigrams, -1)[lookup_indices] == distinct_bigrams
    scored_rows = rows[np.repeat(is_frequent, counts)]
    weight_arrays = None, *np.repeat(
        losses[:, lookup_indices[is_frequent]], counts[is_frequent], axis=1
    )
    sums = (
        _packed(np.bincount(scored_rows, weights, len(lengths)).astype(np.int64))
        for weights in weight_arrays
    )
    yield dict(
        zip(_POSTINGS_SCHEMA.names, (_SCORED_SHARD_ID, doc_ids.to_pylist(), *sums))
    )

    rare_indices = np.flatnonzero(~is_frequent)
    rare_indices = rare_indices[
        np.argsort(distinct_bigrams[rare_indices] % n_shards, kind="stable")
    ]
    for shard_indices in np.split(
        rare_indices, find_run_starts(distinct_bigrams[rare_indices] % n_shards)
    )[1:]:
        offsets = offsets_of(counts[shard_indices])
        shard_rows = rows[
            np.repeat(starts[shard_indices] - offsets[:-1], counts[shard_indices])
            + np.arange(offsets[-1])
        ]
        has_postings = np.bincount(shard_rows) > 0
        yield {
            "shard": distinct_bigrams[shard_indices[0]] % n_shards,
            "doc_ids": doc_ids.take(np.flatnonzero(has_postings)).to_pylist(),
            "steps": _packed(np.diff(distinct_bigrams[shard_indices], prepend=0)),
            "counts": _packed(counts[shard_indices]),
            "rows": _packed((np.cumsum(has_postings) - 1)[shard_rows]),
        }


def _packed(values: np.ndarray) -> bytes:
    """Serialize non-negative integers using the smallest dtype that fits, prefixed with its width in bytes."""
    downcast = values.astype(np.min_scalar_type(values.max()))
    return bytes([downcast.itemsize]) + downcast.tobytes()


def _unpack_integers(packed: pa.Scalar) -> np.ndarray:
    data = packed.as_buffer()
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)


def _compute_shard_losses(postings: pa.Table, shard: _ShardLosses) -> pa.Table:
    batches = []
    for shard_id, doc_ids, *packed in zip(
        *postings.select(_POSTINGS_SCHEMA.names).columns
    ):
        deltas, counts, rows = sums = list(map(_unpack_integers, packed))
        if shard_id.as_py() != _SCORED_SHARD_ID:
            token_losses = np.repeat(shard.losses(np.cumsum(deltas)), counts, axis=1)
            sums = [
                np.bincount(rows, weights).astype(np.int64)
                for weights in (None, *token_losses)
            ]
        batches.append(pa.record_batch([doc_ids.values, *sums], schema=_LOSSES_SCHEMA))
    return pa.Table.from_batches(batches, _LOSSES_SCHEMA)
