"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) over word shingles.

Each shingle is labelled with its number of prior occurrences in the text, which makes all shingles of a text
distinct. A sketch samples the shingles with the smallest hashes and lists them in text order. Two texts have the same
sketch only if they share those shingles, with the same occurrence labels and in the same order.
"""

import numpy as np
import pyarrow as pa

from loamlake.llm.arrays import (
    to_ragged_bytes,
    split_lowercase_words,
    sizes_to_offsets,
    ragged_indices,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def hash_labelled_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's occurrence-labelled shingle hashes as a ragged array. A short text yields one shingle."""
    shingles, offsets = hash_shingles(texts, shingle_size)
    return with_occurrence_labels(shingles, offsets), offsets


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's unlabelled shingle hashes as a ragged array. Repeated shingles have the same hash."""
    words, word_offsets = split_lowercase_words(texts)
    padding = np.maximum(shingle_size - np.diff(word_offsets), 0)
    word_hashes = np.insert(_hash_words(words), np.repeat(word_offsets[1:], padding), 0)
    window_hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        window_hashes = (
            window_hashes * _GOLDEN_GAMMA
            + word_hashes[shift : shift + len(window_hashes)]
        )
    counts = np.diff(word_offsets) + padding - shingle_size + 1
    text_idx = np.repeat(np.arange(len(texts)), counts)
    return _mix64(
        window_hashes[np.arange(len(text_idx)) + text_idx * (shingle_size - 1)]
    ), sizes_to_offsets(counts)


def with_occurrence_labels(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rehash each unlabelled shingle with its number of prior occurrences in the same text."""
    text_idx = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    return _mix64(
        shingles + _count_prior_occurrences(shingles + text_idx * _GOLDEN_GAMMA)
    )


def sketch_keys(
    shingles: np.ndarray, offsets: np.ndarray, sketches: int, samples: int
) -> np.ndarray:
    """Return a matrix of sketch hashes with one row per text and one column per sketch."""
    positions = np.arange(len(shingles), dtype=np.uint64)
    keys = np.empty((len(offsets) - 1, sketches), np.uint64)
    for sketch_idx, multiplier in enumerate(
        _mix64(np.arange(1, sketches + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        # Pack the rank into the high 32 bits and the position into the low 32, so the minimum also gives the argmin.
        packed = shingles * multiplier
        packed &= ~_LOW_32_MASK
        packed |= positions
        sampled_positions = []
        for _ in range(samples):
            sampled_positions.append(
                np.minimum.reduceat(packed, offsets[:-1]) & _LOW_32_MASK
            )
            packed[sampled_positions[-1]] |= ~_LOW_32_MASK
        keys[:, sketch_idx] = multiplier
        for position in np.sort(sampled_positions, axis=0):
            keys[:, sketch_idx] = _mix64(keys[:, sketch_idx] + shingles[position])
    return keys.view(np.int64)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash all bytes of each word, in 8-byte blocks."""
    if not len(words):
        return np.zeros(0, np.uint64)
    data, offsets = to_ragged_bytes(words)
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    n_blocks = (np.diff(offsets) + 7) // 8
    word_idx, block_idx = ragged_indices(n_blocks)
    starts = offsets[word_idx] + 8 * block_idx
    remaining = offsets[word_idx + 1] - starts
    blocks = uint64_view[starts] << (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
    return np.add.reduceat(
        _mix64(blocks + remaining.astype(np.uint64) * _GOLDEN_GAMMA),
        sizes_to_offsets(n_blocks)[:-1],
    )


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    equals_next = np.diff(values[order]) == 0
    dup_idx = np.sort(
        order[np.append(equals_next, False) | np.append(False, equals_next)]
    )
    dup_idx = dup_idx[np.argsort(values[dup_idx], kind="stable")]
    occurrences = np.zeros(len(values), np.uint64)
    occurrences[dup_idx] = np.arange(len(dup_idx)) - np.searchsorted(
        values[dup_idx], values[dup_idx]
    )
    return occurrences


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _MIX_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)
