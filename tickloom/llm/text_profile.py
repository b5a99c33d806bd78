"""Text statistics for the quality rules, computed one Arrow batch at a time."""

import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.batches import Words, get_bytes_and_offsets, lots, split_long_text

# Markup and shell characters. They have their own character class, which the base rules count.
SYMBOLS = "#*$%&|<>"

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "line",
    "punctuation",
    "symbol",
    "sign",
    "other",
)

# Maps a Unicode general category, or its first letter, to a character class.
_CLASS_OF_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "Lt": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "Z": "space",
    "P": "punctuation",
    "S": "sign",
}

# Sentence punctuation, quotes and brackets to strip from both ends of a word.
_EDGE_PUNCTUATION = ".,;:!?\"'()[]«»“”„‘’¿¡…"


def classify_character(character: str) -> int:
    if character in SYMBOLS:
        name = "symbol"
    elif character in "\t\n\x0b\x0c\r":
        name = "line" if character == "\n" else "space"
    else:
        category = unicodedata.category(character)
        name = _CLASS_OF_CATEGORY.get(category) or _CLASS_OF_CATEGORY.get(
            category[0], "other"
        )
    return CHARACTER_CLASSES.index(name)


def compute_histograms(
    rows: np.ndarray, bins: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Count the occurrences of each (row, bin) pair."""
    return np.bincount(rows * shape[1] + bins, minlength=shape[0] * shape[1]).reshape(
        shape
    )


class TextProfile:
    """Statistics for a batch, as arrays with one entry per text. Words are split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self.words = Words.of(texts)
        self.rows = self.words.rows()

    @cached_property
    def terms(self) -> pa.Array:
        """The distinct words, lowercased and stripped of surrounding punctuation for common-word lookups."""
        return pc.utf8_trim(pc.utf8_lower(self.words.distinct), _EDGE_PUNCTUATION)

    @cached_property
    def class_counts(self) -> np.ndarray:
        """Character counts, with one row per text and one column per character class."""
        return sum(map(_count_character_classes, split_long_text(self._texts)))

    def word_chars(self) -> np.ndarray:
        return self._per_text(
            pc.utf8_length(self.words.distinct).to_numpy()[self.words.indices]
        )

    def duplicate_lines(self) -> np.ndarray:
        """Count the non-blank lines that duplicate an earlier line in the same text."""
        texts = self._texts.cast(pa.large_binary()).to_pylist()
        non_blank_lines = (
            [line for line in text.split(b"\n") if line.strip()] for text in texts
        )
        return np.array(
            [len(lines) - len(set(lines)) for lines in non_blank_lines], np.int64
        )

    @cached_property
    def repeated_words(self) -> np.ndarray:
        """The number of words covered by a word trigram that occurs more than once in the same text."""
        word_ids = self.words.indices
        num_buckets = len(lots(len(self.rows)))
        within_text = self.rows[:-2] == self.rows[2:]
        covered = np.zeros(len(word_ids), bool)
        # Identical trigrams hash to the same bucket, so a long text can be processed one bucket at a time.
        bucket_ids = (word_ids[:-2] ^ word_ids[1:-1] ^ word_ids[2:]) % num_buckets
        for bucket in range(num_buckets):
            repeated_starts = self._repeated_windows(
                np.flatnonzero(within_text & (bucket_ids == bucket))
            )
            for offset in range(3):
                covered[repeated_starts + offset] = True
        return self._per_text(covered)

    def term_weights(self, text_weights: np.ndarray) -> np.ndarray:
        """Count the occurrences of each of the `terms`, weighting each occurrence by its text's integer weight."""
        totals = np.zeros(len(self.words.distinct), np.int64)
        has_weight = text_weights > 0
        for chunk in lots(len(self.rows)):
            positions = chunk.start + np.flatnonzero(has_weight[self.rows[chunk]])
            totals += np.bincount(
                self.words.indices[positions],
                text_weights[self.rows[positions]],
                len(totals),
            ).astype(np.int64)
        return totals

    def _repeated_windows(self, starts: np.ndarray) -> np.ndarray:
        keys = self.rows[starts].astype(np.int64)
        key_bound = len(self._texts)
        vocab_size = len(self.words.distinct)
        for offset in range(3):
            if key_bound * vocab_size >= 1 << 63:
                keys, key_bound = _factorize(keys), len(keys)
            keys = keys * vocab_size + self.words.indices[starts + offset]
            key_bound = key_bound * vocab_size
        keys = _factorize(keys)
        return starts[np.bincount(keys)[keys] > 1]

    def _per_text(self, word_values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(self._texts), np.int64)
        for chunk in lots(len(word_values)):
            totals += np.bincount(
                self.rows[chunk], word_values[chunk], len(totals)
            ).astype(np.int64)
        return totals


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        str(get_bytes_and_offsets(texts)[0].data, "utf-8").encode("utf-32-le"),
        np.uint32,
    )
    counts = np.bincount(code_points)
    class_lookup = np.zeros(len(counts), np.uint8)
    class_lookup[counts > 0] = [
        classify_character(chr(code_point)) for code_point in np.flatnonzero(counts)
    ]
    classes_by_text = np.split(
        class_lookup[code_points], np.cumsum(pc.utf8_length(texts).to_numpy())[:-1]
    )
    return np.array(
        [
            np.bincount(classes, minlength=len(CHARACTER_CLASSES))
            for classes in classes_by_text
        ]
    )


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as dense, zero-based integer codes, with equal values sharing a code."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
