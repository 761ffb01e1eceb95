"""Vectorized SuperMinHash signatures (Ertl, 2017) and LSH banding.

Each element generates a random permutation of the signature slots and a candidate value between j and j + 1
for its j-th slot. Each slot keeps its minimum value. As in MinHash, the probability that two sets match in a
slot equals their Jaccard similarity. Because no element can dominate many slots, the estimate has lower
variance. Processing of a set can stop once all its slots are filled, since all later candidates are larger.
"""

import math

import numpy as np

from rackpulse.llm.arrays import GOLDEN_GAMMA, mix64, parent_indices

_EMPTY_SLOT = np.iinfo(np.int64).max


def _shuffled_slots(swap_history: np.ndarray, swap_indices: np.ndarray) -> np.ndarray:
    """Return the slot at each element's Fisher-Yates swap index, given `swap_history` with one row per step.

    The permutation is never materialized. If step i was the last to swap with an index, that index holds the
    value previously at position i.
    """
    step_numbers = np.arange(1, len(swap_history) + 1, dtype=swap_indices.dtype)[
        :, None
    ]
    slots = swap_indices.copy()
    unresolved = np.arange(len(swap_indices))
    while len(unresolved):
        last_swap = ((swap_history == swap_indices) * step_numbers).max(
            axis=0, initial=0
        )
        swapped = np.flatnonzero(last_swap)
        unresolved = unresolved[swapped]
        swap_indices = last_swap[swapped] - 1
        swap_history = swap_history.take(swapped, axis=1)
        slots[unresolved] = swap_indices
    return slots


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of `size` fixed-point values (units of 2 ** -32) for each set of 64-bit hashes."""
    signatures = np.full((len(offsets) - 1, size), _EMPTY_SLOT)
    rows = np.flatnonzero(np.diff(offsets))
    counts = np.diff(offsets)
    row_offsets = parent_indices(offsets) * size
    swap_history = np.empty((0, len(elements)), np.min_scalar_type(size))
    for step in range(size):
        elements = elements + GOLDEN_GAMMA
        random_bits = mix64(elements)
        swap_indices = (
            (random_bits >> np.uint64(32)) * np.uint64(size - step) >> np.uint64(32)
        ).astype(swap_history.dtype) + step
        candidates = random_bits.view(np.int64) & 0xFFFFFFFF | step << 32
        np.minimum.at(
            signatures.reshape(-1),
            row_offsets + _shuffled_slots(swap_history, swap_indices),
            candidates,
        )
        swap_history = np.vstack([swap_history, swap_indices])

        is_incomplete = signatures.take(rows, axis=0).max(axis=1) == _EMPTY_SLOT
        if not is_incomplete.any():
            break
        # Later candidates cannot change a complete signature, so only prune sets when it saves significant work.
        if counts[rows[is_incomplete]].sum() < 0.8 * len(elements):
            active = np.flatnonzero(np.repeat(is_incomplete, counts[rows]))
            rows = rows[is_incomplete]
            elements = elements.take(active)
            row_offsets = row_offsets.take(active)
            swap_history = swap_history.take(active, axis=1)
    return signatures


def required_band_count(
    similarity: float, band_size: int, false_negative_rate: float
) -> int:
    """Return the number of bands needed to miss a pair at `similarity` with probability at most `false_negative_rate`."""
    return (
        1
        if similarity >= 1
        else math.ceil(
            math.log(false_negative_rate) / math.log1p(-(similarity**band_size))
        )
    )


def compute_band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of each signature, seeding by band index so equal values in different bands get different keys."""
    bands = signatures.view(np.uint64).reshape(len(signatures), -1, band_size)
    keys = np.arange(bands.shape[1], dtype=np.uint64)
    for slot in range(band_size):
        keys = mix64(keys * GOLDEN_GAMMA + bands[:, :, slot])
    return keys.view(np.int64)
