"""Order MinHash sketches (Marçais et al., 2019) and exact similarity checks to verify matches.

Texts are compared as sequences of lower-cased words, each represented by a 64-bit hash.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_WORKING_CELLS = 1 << 21
_INITIAL_BAND_WIDTH = 128
FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity thresholds and sketch parameters for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `min_jaccard` and their word-level edit similarity is at least `min_alignment`. Each text
    has `sketches` sketches of `picks` shingles each. Without reordering, two texts with Jaccard
    similarity s collide in a given sketch with probability about s ** picks, so the defaults miss
    3 in a million pairs at 0.8. For a lower threshold, use fewer picks or more sketches.
    """

    min_jaccard: float = 0.8
    min_alignment: float = 0.8
    shingle_words: int = 5
    picks: int = 4
    sketches: int = 24
    seed: int = 0

    @cached_property
    def _permutations(self) -> np.ndarray:
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 64, size=self.sketches, dtype="u8"
        )
        return multipliers | np.uint64(1)

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Hash each word n-gram, in text order. A text shorter than n words yields one shingle."""
        count = max(len(words) - self.shingle_words + 1, 1)
        hashes = np.zeros(count, np.uint64)
        for offset in range(min(self.shingle_words, len(words))):
            hashes = hashes * _HASH_MULTIPLIER + words[offset : offset + count]
        return hashes

    def shingle_set(self, words: np.ndarray) -> np.ndarray:
        sorted_shingles = np.sort(self.shingles(words))
        return sorted_shingles[_run_start_mask(sorted_shingles)]

    def sketch(self, words: np.ndarray) -> np.ndarray:
        """Hash each permutation's smallest occurrence-indexed shingles, in text order, to a key."""
        hashes = _hash_with_occurrence_index(self.shingles(words))
        positions = np.empty((self.sketches, min(self.picks, len(hashes))), np.intp)
        batch_size = max(_MAX_WORKING_CELLS // len(hashes), 1)
        for start in range(0, self.sketches, batch_size):
            permuted = self._permutations[start : start + batch_size, None] * hashes
            for min_positions in positions[start : start + batch_size].T:
                min_positions[:] = permuted.argmin(axis=1)
                permuted[np.arange(len(min_positions)), min_positions] = np.iinfo(
                    np.uint64
                ).max
        keys = self._permutations
        for shingle in hashes[np.sort(positions, axis=1)].T:
            keys = keys * _HASH_MULTIPLIER + shingle
        return keys.view(np.int64)

    def share_enough(
        self, intersection_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check whether two sets whose sizes sum to `total_size` meet the Jaccard threshold."""
        return (
            intersection_size
            >= self.min_jaccard * (total_size - intersection_size) - FLOAT_TOLERANCE
        )

    def aligned(self, left: np.ndarray, right: np.ndarray) -> bool:
        max_edits = int(
            (1 - self.min_alignment) * max(len(left), len(right)) + FLOAT_TOLERANCE
        )
        return within_edit_distance(left, right, max_edits)

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        left_set = self.shingle_set(left)
        right_set = self.shingle_set(right)
        intersection_size = len(np.intersect1d(left_set, right_set, assume_unique=True))
        return self.share_enough(
            intersection_size, len(left_set) + len(right_set)
        ) and self.aligned(left, right)


def lower_words(text: str) -> list[bytes]:
    return text.lower().encode().split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the intersection size of each pair of different sets in a block of bounded size."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sets)), [len(values) for values in sets])[order]
    is_run_start = _run_start_mask(elements[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    counts = np.zeros((len(sets), len(sets)))
    num_columns = columns.max(initial=-1) + 1
    batch_size = max(_MAX_WORKING_CELLS // len(sets), 1)
    for start in range(0, num_columns, batch_size):
        batch = slice(*columns.searchsorted([start, start + batch_size]))
        incidence = np.zeros(
            (len(sets), min(batch_size, num_columns - start)), np.float32
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        counts += incidence @ incidence.T
    return counts


def within_edit_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most `max_edits`.

    Uses Ukkonen's banded alignment (1985). Near duplicates need few edits beyond their difference
    in length, so narrow bands are tried first.
    """
    length_diff = abs(len(right) - len(left))
    band_width = _INITIAL_BAND_WIDTH
    while length_diff + band_width < max_edits:
        if _aligns_in_band(left, right, length_diff + band_width):
            return True
        band_width *= 4
    return length_diff <= max_edits and _aligns_in_band(left, right, max_edits)


def _aligns_in_band(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Check for an alignment within `max_edits`, tracking the furthest row per feasible diagonal."""
    target_diagonal = len(right) - len(left)
    # Distinct sentinels guarantee that every run of matches terminates.
    rows = np.append(left, np.uint64(0))
    columns = np.append(right, np.uint64(1))
    centre = max_edits + 1
    furthest = np.full(2 * centre + 1, -2 * centre)
    furthest[centre] = -1
    for edits in range(max_edits + 1):
        remaining = max_edits - edits
        low = max(-edits, target_diagonal - remaining, -len(left))
        high = min(edits, target_diagonal + remaining, len(right))
        band = np.arange(low, high + 1)
        previous = furthest[centre + low - 1 : centre + high + 2]
        frontier = np.maximum(
            previous[:-2], np.maximum(previous[1:-1], previous[2:]) + 1
        )
        frontier = np.minimum(frontier, np.minimum(len(left), len(right) - band))
        furthest[centre + low : centre + high + 1] = _extend_diagonals(
            rows, columns, frontier, band
        )
        if furthest[centre + target_diagonal] == len(left):
            return True
    return False


def _extend_diagonals(
    rows: np.ndarray, columns: np.ndarray, frontier: np.ndarray, band: np.ndarray
) -> np.ndarray:
    """Extend each diagonal to its next mismatch, using increasing strides."""
    active = np.arange(len(band))
    stride = max(256 // len(band), 1)
    while active.size:
        row_indices = frontier[active, None] + np.arange(stride)
        col_indices = row_indices + band[active, None]
        mismatches = rows.take(row_indices, mode="clip") != columns.take(
            col_indices, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        frontier[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch]
        stride = min(stride * 8, max(_MAX_WORKING_CELLS // (active.size + 1), 1))
    return frontier


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])


def _hash_with_occurrence_index(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its number of previous occurrences."""
    hashes = shingles.copy()
    is_run_start = _run_start_mask(np.sort(shingles))
    if not is_run_start.all():
        positions = np.arange(len(shingles), dtype=np.uint64)
        occurrence_indices = positions - np.maximum.accumulate(positions * is_run_start)
        hashes[np.argsort(shingles, kind="stable")] += (
            occurrence_indices * _HASH_MULTIPLIER
        )
    return hashes ^ (hashes >> np.uint64(32))
