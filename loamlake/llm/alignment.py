"""Verify near duplicates by aligning their shingle sequences.

The similarity of two texts is the fraction of columns in their optimal alignment that are matches; the remaining
columns are insertions or deletions. For order-preserving edits it equals the Jaccard similarity of the shingles;
moving a passage lowers it. A repeated shingle may match any of its occurrences in the other text.
"""

from collections.abc import Iterator, Sequence

import numpy as np

_STRIP_WIDTH = 2048
_MATRIX_CELLS = 1 << 22


def min_required_matches(
    total_length: np.ndarray | int, threshold: float
) -> np.ndarray:
    """Return the matches two sequences with `total_length` shingles combined need to reach the similarity threshold."""
    return np.ceil(total_length * threshold / (1 + threshold) - 1e-9).astype(np.int64)


def meets_similarity_threshold(
    first: np.ndarray, second: np.ndarray, threshold: float
) -> bool:
    """Return whether the similarity of two sequences is at least `threshold`. The result is exact."""
    min_matches = int(min_required_matches(len(first) + len(second), threshold))
    unique_shingles, shingle_ids = np.unique(
        np.concatenate([first, second]), return_inverse=True
    )
    first, second = shingle_ids[: len(first)], shingle_ids[len(first) :]
    shared_counts = np.minimum(
        np.bincount(first, minlength=len(unique_shingles)),
        np.bincount(second, minlength=len(unique_shingles)),
    )
    if shared_counts.sum() < min_matches:
        return False
    # A shingle missing from the other text is a gap in every alignment, so drop it and narrow the band accordingly.
    first = first[shared_counts[first] > 0]
    second = second[shared_counts[second] > 0]
    min_length, max_length = sorted((len(first), len(second)))
    diagonal_matches = np.count_nonzero(first[:min_length] == second[:min_length])
    return (
        diagonal_matches >= min_matches
        or count_banded_matches(first, second, max_length - min_matches) >= min_matches
    )


def count_banded_matches(
    first: np.ndarray, second: np.ndarray, band: int, strip_width: int = _STRIP_WIDTH
) -> int:
    """Return the length of the banded longest common subsequence (LCS) of `first` and `second`.

    Only matches within `band` of the diagonal count. The dynamic programming table is computed with bit vectors
    (Crochemore et al., 2001), one strip of columns at a time, to avoid quadratic memory use.
    """
    row_shingles = first.tolist()
    carries = [0] * len(first)
    matches = 0
    all_ones = (1 << strip_width) - 1
    for start in range(0, len(second), strip_width):
        match_masks: dict[int, int] = {}
        for position, shingle in enumerate(
            second[start : start + strip_width].tolist()
        ):
            match_masks[shingle] = match_masks.get(shingle, 0) | 1 << position
        unmatched = all_ones
        for row in range(
            max(start - band, 0), min(start + strip_width + band, len(row_shingles))
        ):
            if match_bits := unmatched & match_masks.get(row_shingles[row], 0):
                match_bits &= (1 << min(row + band + 1 - start, strip_width)) - (
                    1 << max(row - band - start, 0)
                )
            if match_bits or carries[row]:
                total = unmatched + match_bits + carries[row]
                carries[row], unmatched = (
                    total >> strip_width,
                    (total | unmatched - match_bits) & all_ones,
                )
        matches += strip_width - unmatched.bit_count()
    return matches


def merge_similar_classes(
    classes: Sequence[int],
    sequences: Sequence[np.ndarray],
    labelled_sequences: Sequence[np.ndarray],
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Merge the classes in a block that verified pairs connect, yielding (old id, smallest connected id) per change.

    A pair is aligned only if it shares enough shingles and is not yet connected, so a block of near duplicates costs
    one alignment per text. Alignment uses `sequences`. The occurrence-numbered `labelled_sequences` are only used to
    count shared shingles including repeats, which is an upper bound on the number of matches.
    """
    old_classes = np.array(classes)
    if (old_classes == old_classes[0]).all():
        return
    lengths = np.array([len(sequence) for sequence in sequences])
    candidates, shared_counts = _count_shared_shingles(
        old_classes, labelled_sequences, lengths, threshold
    )
    new_classes = old_classes.copy()
    for i, text_idx in enumerate(candidates):
        other_indices = candidates[:i]
        other_indices = other_indices[
            shared_counts[i, :i]
            >= min_required_matches(
                lengths[text_idx] + lengths[other_indices], threshold
            )
        ]
        while len(
            other_indices := other_indices[
                new_classes[other_indices] != new_classes[text_idx]
            ]
        ):
            other_idx = other_indices[0]
            other_indices = other_indices[1:]
            if meets_similarity_threshold(
                sequences[text_idx], sequences[other_idx], threshold
            ):
                min_class, max_class = sorted(
                    (new_classes[text_idx], new_classes[other_idx])
                )
                new_classes[new_classes == max_class] = min_class
    changed = old_classes != new_classes
    yield from set(
        zip(old_classes[changed].tolist(), new_classes[changed].tolist(), strict=True)
    )


def _count_shared_shingles(
    classes: np.ndarray,
    sequences: Sequence[np.ndarray],
    lengths: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of texts with enough cross-class shingles, and how many such shingles each pair shares."""
    text_indices = np.repeat(np.arange(len(sequences)), lengths)
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(sequences), return_inverse=True
    )
    representative_class = np.empty(len(unique_shingles), classes.dtype)
    representative_class[shingle_ids] = classes[text_indices]
    is_cross_class = np.zeros(len(unique_shingles), bool)
    is_cross_class[
        shingle_ids[representative_class[shingle_ids] != classes[text_indices]]
    ] = True
    is_candidate = (
        np.bincount(text_indices, is_cross_class[shingle_ids])
        >= threshold * lengths - 1e-9
    )
    candidates = np.flatnonzero(is_candidate)
    mask = is_cross_class[shingle_ids] & is_candidate[text_indices]
    rows = (np.cumsum(is_candidate) - 1)[text_indices[mask]]
    columns = (np.cumsum(is_cross_class) - 1)[shingle_ids[mask]]

    shared_counts = np.zeros((len(candidates), len(candidates)))
    num_columns = columns.max(initial=-1) + 1
    width = _MATRIX_CELLS // max(len(candidates), 1)
    for start in range(0, num_columns, width):
        in_strip = (columns >= start) & (columns < start + width)
        incidence = np.zeros(
            (len(candidates), min(width, num_columns - start)), np.float32
        )
        incidence[rows[in_strip], columns[in_strip] - start] = 1
        shared_counts += incidence @ incidence.T
    return candidates, shared_counts
