"""Word shingling, MinHash signatures, and vectorized comparison of candidate pairs.

Pairs are pruned as in BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search", 2012): signatures are compared a few values at a time, and a pair is dropped as soon as its
probability of reaching the similarity threshold is too low.
"""

from dataclasses import dataclass
from functools import cache
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from toolcrib.errors import InvalidOptionError
from toolcrib.llm.ragged import (
    sizes_to_bounds,
    segment_ids,
    to_python_list,
    concat_ranges,
    run_bounds,
    mix64,
)
from toolcrib.llm.words import split_words

SIGNATURE_DTYPE = np.dtype("<u2")

_SHINGLES_PER_BATCH = 1024
_MATRIX_COLUMNS = 2048
# With more pairs per set than this, one matrix product is cheaper than comparing pair by pair.
_DENSE_PAIRS_PER_SET = 4


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their sets of shingles (``shingle_words`` consecutive words) have a Jaccard similarity of at
    least ``threshold``. They are a candidate pair if they collide in any of ``bands`` bands of ``band_values`` MinHash
    values. After every ``step_values`` values, a pair is pruned if its posterior match probability is below
    ``tolerance``. With the defaults, the false negative rate for a pair exactly at the threshold is about 1 in
    100,000. There are no false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_values: int = 5
    step_values: int = 32
    tolerance: float = 1e-6

    def __post_init__(self):
        if (
            not 0 < self.threshold < 1
            or min(self.shingle_words, self.bands, self.band_values, self.step_values)
            < 1
        ):
            raise InvalidOptionError(
                "the threshold must lie between 0 and 1, and all sizes must be positive"
            )

    @property
    def signature_values(self) -> int:
        return self.bands * self.band_values


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. Short texts are padded to one shingle."""
    words = split_words(texts)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(words.vocabulary)), np.uint64
    )
    bounds = sizes_to_bounds(np.maximum(np.diff(words.bounds), shingle_words))
    padded = np.zeros(bounds[-1], np.uint64)
    padded[concat_ranges(bounds[:-1], np.diff(words.bounds))] = word_hashes[words.codes]
    hashes = padded
    for offset in range(1, shingle_words):
        hashes = mix64(hashes[:-1]) + padded[offset:]
    sorted_hashes = (
        np.sort(hashes[start : end - shingle_words + 1])
        for start, end in pairwise(bounds.tolist())
    )
    return [text_hashes[run_bounds(text_hashes)[:-1]] for text_hashes in sorted_hashes]


@cache
def _generate_hash_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each of which permutes the 32-bit integers."""
    return np.array(
        [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(count)], np.uint32
    )


def compute_signature(shingles: np.ndarray, num_hashes: int) -> bytes:
    """Return the MinHash signature of a shingle set, with each value hashed down to 16 bits."""
    multipliers = _generate_hash_multipliers(num_hashes)
    hashes32 = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    minima = np.full(num_hashes, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
        np.minimum(
            minima,
            (hashes32[start : start + _SHINGLES_PER_BATCH, None] * multipliers).min(
                axis=0
            ),
            out=minima,
        )
    return (
        (mix64(minima.astype(np.uint64)) >> np.uint64(48))
        .astype(SIGNATURE_DTYPE)
        .tobytes()
    )


@cache
def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Return how many of ``compared`` values must agree for a posterior match probability of at least ``tolerance``.

    Under a uniform prior, m agreements give the similarity a Beta(m + 1, compared - m + 1) posterior. Its tail above
    the threshold equals the probability of at most m successes in ``compared + 1`` trials with rate ``threshold``.
    """
    trials = compared + 1
    tails = accumulate(
        comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(compared)
    )
    return sum(tail < tolerance for tail in tails)


def prune_candidate_pairs(
    signatures: np.ndarray,
    band_ids: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    settings: JaccardSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate candidate pairs across bands and return those that pass Bayesian pruning.

    Two texts are a candidate pair in every band in which they collide. A pair is kept only if its band in
    ``band_ids`` is the first of those, so no pair is counted twice.
    """
    band_keys = np.zeros((settings.bands, len(signatures)), np.uint64)
    for offset in range(settings.band_values):
        band_keys = mix64(band_keys) + signatures[:, offset :: settings.band_values].T
    is_first_collision = np.zeros(len(left), bool)
    pending = np.arange(len(left))
    for band_id, keys in enumerate(band_keys):
        collides = keys[left[pending]] == keys[right[pending]]
        is_source_band = band_ids[left[pending]] == band_id
        is_first_collision[pending[collides & is_source_band]] = True
        pending = pending[~collides & ~is_source_band]
    left = left[is_first_collision]
    right = right[is_first_collision]
    matches = np.zeros(len(left), np.int64)
    for start in range(0, settings.signature_values, settings.step_values):
        values = signatures[:, start : start + settings.step_values]
        matches += np.count_nonzero(values[left] == values[right], axis=1)
        is_candidate = matches >= fewest_matches(
            start + values.shape[1], settings.threshold, settings.tolerance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(left[np.searchsorted(left[:-1], right)] == right)


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size of each pair of ``sets`` indexed by ``left`` and ``right``."""
    if len(left) <= _DENSE_PAIRS_PER_SET * len(sets):
        return np.array(
            [
                _intersection_size(sets[a], sets[b])
                for a, b in zip(left.tolist(), right.tolist())
            ]
        )
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    runs = run_bounds(shingles[order])
    doc_freqs = np.diff(runs)
    rows = segment_ids(sizes_to_bounds([len(hashes) for hashes in sets]))[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    column_bounds = sizes_to_bounds(doc_freqs[doc_freqs > 1])
    columns = segment_ids(column_bounds)
    shared_counts = np.zeros(len(left), np.int64)
    for start, end in pairwise([*column_bounds[:-1:_MATRIX_COLUMNS], len(rows)]):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        shared_counts += (incidence @ incidence.T)[left, right].astype(np.int64)
    return shared_counts


def find_component_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest row index in the connected component of each of ``count`` rows, using the pairs as edges."""
    roots = np.arange(count)
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots
