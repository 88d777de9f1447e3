"""Batch computation of shingle sets and their SetSketch registers (Ertl, "SetSketch", VLDB 2021).

Every element generates an exponentially distributed value for each register. A register stores the minimum,
quantised to exponentially spaced levels, with smaller values mapping to higher levels. The sketch of a union
is therefore the element-wise maximum of the sketches, and the fraction of equal registers between two sets
approximates their Jaccard similarity.
"""

import numpy as np

from reportflow.llm.batches import WordBatch, sizes_to_offsets, concat_ranges

BANDS = 40
BAND_REGISTERS = 4
REGISTERS = BANDS * BAND_REGISTERS

# A base close to 1 makes register collisions rare; with this rate, 16 bits cover sets of up to 10**18 elements.
_BASE = 1.001
_RATE = 20.0
_MAX_REGISTER_VALUE = 65_535
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_ORDERING_REGISTERS = 16
_SEARCH_STEPS = 12


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(words: WordBatch, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the offsets delimiting the texts.

    A text with fewer than ``shingle_size`` words produces one shingle, and a text without words produces none.
    """
    counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    # Zero-pad each text so that short texts still fill a shingle.
    starts = words.bounds[:-1] + shingle_size * np.arange(len(counts))
    padded = np.zeros(len(words.codes) + shingle_size * (len(counts) + 1), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    rolling_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * _GOLDEN_GAMMA + padded[shift : shift - shingle_size]
        )
    shingles = mix64(rolling_hashes[concat_ranges(starts, counts)])
    offsets = sizes_to_offsets(counts)

    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        shingles[is_first_occurrence[:-1]],
        sizes_to_offsets(is_first_occurrence[:-1])[offsets],
    )


def sketch(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the SetSketch registers, one row per set. An empty set has all-zero registers.

    Each element seeds a Poisson process whose points are assigned to random registers. The points increase,
    so sampling stops once they exceed the set's largest register minimum: in a large set, after the first point.
    """
    num_sets = len(offsets) - 1
    minima = np.full(num_sets * REGISTERS, np.inf)
    set_ids = np.repeat(np.arange(num_sets), np.diff(offsets))
    last_points = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draws = np.arange(num_draws + 1, max(2 * num_draws, 1) + 1, dtype=np.uint64)
        bits = mix64(elements + (draws * _GOLDEN_GAMMA)[:, None])
        uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2.0**40
        points = last_points - np.cumsum(np.log(uniform), axis=0) / (_RATE * REGISTERS)
        register_indices = ((bits.view(np.int64) & 0xFFFFFF) * REGISTERS) >> 24
        np.minimum.at(
            minima, (set_ids * REGISTERS + register_indices).ravel(), points.ravel()
        )
        active = points[-1] < minima.reshape(num_sets, REGISTERS).max(axis=1)[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        num_draws = int(draws[-1])
    levels = np.clip(
        np.floor(1 - np.log(minima) / np.log(_BASE)), 0, _MAX_REGISTER_VALUE
    )
    return levels.astype("<u2").reshape(num_sets, REGISTERS)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def band_keys(registers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the LSH bucket and sort key for each set and band.

    The sort key packs four bits from each of the registers following the band, so the most similar sets
    in a bucket sort together.
    """
    bands = np.ascontiguousarray(registers).view("<u8")
    buckets = mix64(bands + mix64(np.arange(1, BANDS + 1, dtype=np.uint64)))
    sort_keys = np.zeros_like(buckets)
    for step in range(_ORDERING_REGISTERS):
        register_indices = (np.arange(1, BANDS + 1) * BAND_REGISTERS + step) % REGISTERS
        sort_keys = (sort_keys << np.uint64(4)) | (registers[:, register_indices] & 15)
    return buckets.view(np.int64), sort_keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood Jaccard estimate and a log-likelihood ratio for each pair.

    The ratio measures the evidence against a similarity of at least ``threshold``. The likelihood uses both
    set sizes and the counts of higher, lower and equal registers, which is more informative than the count
    of equal registers alone.
    """
    num_higher = (left > right).sum(axis=1)
    num_lower = (left < right).sum(axis=1)
    left_fraction = left_sizes / (left_sizes + right_sizes)
    right_fraction = 1 - left_fraction

    def prob_register_higher(exclusive_fraction: np.ndarray) -> np.ndarray:
        return np.maximum(
            -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / np.log(_BASE), 1e-300
        )

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        p_higher = prob_register_higher(left_fraction - right_fraction * similarity)
        p_lower = prob_register_higher(right_fraction - left_fraction * similarity)
        p_equal = np.maximum(1 - p_higher - p_lower, 1e-300)
        return (
            num_higher * np.log(p_higher)
            + num_lower * np.log(p_lower)
            + (REGISTERS - num_higher - num_lower) * np.log(p_equal)
        )

    # The log-likelihood is concave, so bisect on the sign of its slope to find the maximum.
    low = np.zeros(len(left))
    high = np.minimum(left_sizes, right_sizes) / np.maximum(left_sizes, right_sizes)
    for _ in range(_SEARCH_STEPS):
        mid = (low + high) / 2
        is_increasing = log_likelihood(mid + 1e-7) > log_likelihood(mid)
        low = np.where(is_increasing, mid, low)
        high = np.where(is_increasing, high, mid)
    estimate = (low + high) / 2
    return estimate, log_likelihood(estimate) - log_likelihood(
        np.maximum(estimate, threshold)
    )
