"""Compute word shingle sets and their b-bit MinHash signatures, one Arrow batch at a time."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm.batches import Words, lots, offsets_of, spans

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Every permutation scans the same shingles, so process them in batches that fit in the CPU cache.
_SHINGLES_PER_BATCH = 1 << 16


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the offsets of each set.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one shingle, and a text with
    no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that windows never cross into the next one and short texts still fill a window.
    padded = np.insert(
        words.indices, words.offsets[1:].repeat(shingle_size), len(word_hashes)
    )
    word_hashes = np.append(word_hashes, np.uint64(0))
    shingles = np.zeros(len(padded) - shingle_size, np.uint64)
    for chunk in lots(len(shingles)):
        acc = shingles[chunk]
        hashes = word_hashes[padded[chunk.start : chunk.stop + shingle_size]]
        for position in range(shingle_size):
            acc += hashes[position : position + len(acc)]
            acc *= _HASH_MULTIPLIER
            acc ^= acc >> np.uint64(32)

    starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
    ends = starts + np.maximum(
        words.counts - shingle_size + 1, np.minimum(words.counts, 1)
    )
    text_slices = list(map(slice, starts.tolist(), ends.tolist()))
    keep_mask = np.zeros(len(shingles), bool)
    for text_slice in text_slices:
        shingles[text_slice].sort()
        keep_mask[text_slice] = True
    keep_mask[1:] &= (shingles[1:] != shingles[:-1]) | ~keep_mask[:-1]
    return shingles[keep_mask], offsets_of(
        [np.count_nonzero(keep_mask[text_slice]) for text_slice in text_slices]
    )


def compute_set_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each shingle set."""
    return pa.array(
        [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(shingles, offsets[1:-1])
        ],
        pa.binary(),
    )


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, num_perm: int
) -> np.ndarray:
    """Return each set's bit-mixed minimum under each of ``num_perm`` permutations, or zeros for an empty set."""
    seeds = np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) for seed in range(num_perm)], np.uint64
    )
    multipliers = seeds.astype(np.uint32) | np.uint32(1)
    increments = (seeds >> np.uint64(32)).astype(np.uint32)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    minhashes = np.zeros((num_perm, len(offsets) - 1), np.uint32)
    for span in spans(np.diff(offsets)[non_empty_rows], _SHINGLES_PER_BATCH):
        rows = non_empty_rows[span]
        values = shingles[offsets[rows[0]] : offsets[rows[-1] + 1]].astype(np.uint32)
        starts = offsets[rows] - offsets[rows[0]]
        permuted = np.empty_like(values)
        for perm_idx in range(num_perm):
            np.multiply(values, multipliers[perm_idx], out=permuted)
            permuted += increments[perm_idx]
            minhashes[perm_idx, rows] = np.minimum.reduceat(permuted, starts)
    # A product's low bits depend only on its factors' low bits. Signatures keep the low bits, so mix in the high ones.
    minhashes ^= minhashes >> 16
    minhashes *= _HASH_MULTIPLIER.astype(np.uint32)
    return (minhashes ^ minhashes >> 16).T
