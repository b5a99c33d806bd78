"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickloom.llm.batches import (
    WorkerCache,
    Words,
    get_bytes_and_offsets,
    from_bytes,
    make_list_array,
    split_long_text,
)

# Per-worker size limit for the cache of words and their token ids.
CACHE_BYTES = 32 << 20

_WORDS_PER_LINE = 32
_PUNCTUATION = ".,;:!?"

# Covers every kind of ASCII whitespace between letters, digits, combining marks and punctuation.
_PROBE_TEXT = (
    " It's  42\tdegrees, a. b; c: d?!\r\nΟΔΟΣ \u0301a 's\x0b\x0c1 2 . . 語 語 \n"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def get_vocabulary_size(path: str) -> int:
    """Return the largest token id in a tokenizer file plus one."""
    return max(Tokenizer.from_file(path).get_vocab().values()) + 1


class TextEncoder:
    """Encodes without added special tokens, truncation or padding, and appends ``end_id`` to every text.

    If a tokenizer uses an end-of-word suffix and discards whitespace, a text's ids are its words' ids concatenated.
    When a probe text confirms this, each distinct word is encoded once, which is several times faster. Other
    tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task on each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        self._word_ends = np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        )
        self._by_word = bool(suffix) and self._passes_probe()

    @classmethod
    def per_worker(cls, spark: SparkSession, path: str, end_id: int) -> WorkerCache:
        """Create a per-worker cached encoder. The file is read on the driver, so executors do not need a copy."""
        return WorkerCache(spark, cls, Path(path).read_text(encoding="utf-8"), end_id)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them."""
        if self._by_word:
            *leading_chunks, (data, offsets) = map(
                self._encode_by_word, split_long_text(texts)
            )
        else:
            leading_chunks, (data, offsets) = [], get_bytes_and_offsets(
                self._encode(texts)
            )
        terminated_ids = np.insert(data.view(np.int32), offsets[1:] // 4, self._end_id)
        ids = np.concatenate(
            [*(chunk.view(np.int32) for chunk, _ in leading_chunks), terminated_ids]
        )
        return ids, np.append(offsets[:-1] // 4 + np.arange(len(texts)), len(ids))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        data, offsets = get_bytes_and_offsets(
            self._ids_of_words(words.distinct).take(words.indices)
        )
        return data, offsets[words.offsets]

    def _passes_probe(self) -> bool:
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        ids_by_word = self._ids_of_words(pa.array(probe.split())).to_pylist()
        return [b"".join(ids_by_word)] == self._encode(pa.array([probe])).to_pylist()

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Encode words, looking up punctuation that follows the last letter separately to reduce cache misses."""
        data, offsets = get_bytes_and_offsets(words)
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        last_bytes = pc.binary_slice(stems.cast(pa.binary()), -1).view(pa.string())
        split_offsets = np.where(
            pc.ascii_is_alpha(last_bytes),
            offsets[:-1] + pc.binary_length(stems).to_numpy(),
            offsets[1:],
        )
        pieces = from_bytes(
            data,
            np.insert(offsets, np.arange(1, len(offsets)), split_offsets),
            pa.string(),
        ).dictionary_encode()
        data, offsets = get_bytes_and_offsets(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return from_bytes(data, offsets[::2], pa.binary())

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        # Build the hash table on the requested words, which fit in the CPU cache, and probe it with the cached words.
        request_indices = (
            pc.index_in(self._known["word"], distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        cache_rows = np.full(len(distinct_words), -1)
        cache_rows[request_indices[hits]] = hits
        is_miss = cache_rows < 0
        is_alpha = pc.utf8_is_alpha(distinct_words).to_numpy(zero_copy_only=False)
        alpha_misses = np.flatnonzero(is_miss & is_alpha)
        other_misses = np.flatnonzero(is_miss & ~is_alpha)
        misses = np.concatenate([alpha_misses, other_misses])
        cache_rows[misses] = len(self._known) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [
                self._encode_plain_words(distinct_words.take(alpha_misses)),
                self._encode(distinct_words.take(other_misses)),
            ]
        )
        cache = pa.concat_batches(
            [
                self._known,
                pa.record_batch({"word": distinct_words.take(misses), "ids": ids}),
            ]
        )
        # Frequent words appear early, so eviction keeps the older half of the cache plus the words just requested.
        is_full = cache.nbytes > CACHE_BYTES
        self._known = (
            cache.take(np.union1d(np.arange(len(self._known) // 2), cache_rows))
            if is_full
            else cache
        )
        return cache["ids"].take(cache_rows)

    def _encode_plain_words(self, words: pa.Array) -> pa.Array:
        """Encode words joined into lines, then split the ids at end-of-word tokens.

        This amortizes the library's per-text overhead, which is about the cost of encoding one word.
        """
        lines = make_list_array(
            words, np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
        )
        ids = get_bytes_and_offsets(self._encode(pc.binary_join(lines, " ")))[0].view(
            np.int32
        )
        ends = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        return (
            from_bytes(ids, 4 * np.append(0, ends), pa.binary())
            if len(ends) == len(words)
            else self._encode(words)
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as a byte string of packed 32-bit integers."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [array("i", encoding.ids).tobytes() for encoding in encodings], pa.binary()
        )
