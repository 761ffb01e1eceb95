"""Word shingle sets: hashes for signatures, bitmaps for similarity bounds, and exact IDs for comparison within a task."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rackpulse.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    changes,
    flatten_text_bytes,
    mix64,
    parent_indices,
    concat_ranges,
)
from rackpulse.llm.words import LOWER_CASE, Words, split_words


def _shingle_offsets(words: Words, size: int) -> np.ndarray:
    """Return per-text shingle offsets. A text shorter than `size` words has one shingle, or none if it has no words."""
    return sizes_to_offsets(
        np.minimum(words.counts, np.maximum(words.counts - size + 1, 1))
    )


def _shingle_columns(
    words: Words, codes: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """Yield the word codes of all shingles one position at a time, padding short texts with 0."""
    counts = np.diff(_shingle_offsets(words, size))
    starts = concat_ranges(words.bounds[:-1], counts)
    text_ends = np.repeat(words.bounds[1:], counts)
    for position in range(size):
        yield codes.take(starts + position, mode="clip") * (
            starts + position < text_ends
        )


def hash_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes and the per-text offsets."""
    words = split_words(texts, LOWER_CASE)
    offsets = _shingle_offsets(words, size)
    shingles = np.zeros(offsets[-1], np.uint64)
    for column in _shingle_columns(words, words.hashes(), size):
        shingles = shingles * GOLDEN_GAMMA + column
    shingles = mix64(shingles)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_indices = np.flatnonzero(
        changes(shingles) | changes(parent_indices(offsets))
    )
    return shingles.take(distinct_indices), distinct_indices.searchsorted(offsets)


def build_parity_bitmaps(
    shingles: np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a bitmap per hashed set in which each shingle toggles one bit.

    Widths are powers of two, with four to eight bits per shingle and a minimum of 64 bits.
    """
    widths = 1 << np.ceil(np.log2(np.maximum(4 * np.diff(offsets), 64))).astype(
        np.int64
    )
    bit_offsets = sizes_to_offsets(widths)
    text_indices = parent_indices(offsets)
    toggle_counts = np.bincount(
        bit_offsets[text_indices]
        + (shingles.view(np.int64) & widths[text_indices] - 1),
        minlength=bit_offsets[-1],
    )
    return to_binary_array(
        np.packbits(toggle_counts.astype(np.uint8) & 1), bit_offsets // 8
    )


def bitmap_candidate_mask(
    bitmaps: pa.Array,
    sizes: np.ndarray,
    threshold_pct: int,
    probes: np.ndarray,
    targets: np.ndarray,
    components: np.ndarray,
) -> np.ndarray:
    """Return a mask of rows that may belong to a similar probe-target pair from different `components`.

    Shared shingles toggle the same bits, so the Hamming distance between two bitmaps is a lower bound on the size
    of the sets' symmetric difference. The filter has no false negatives, even when bitmaps are XOR-folded to a
    common width.
    """
    data, offsets = flatten_text_bytes(bitmaps)
    widths = np.diff(offsets)
    is_candidate = np.zeros(len(sizes), bool)

    def fold_bitmaps(rows: np.ndarray, width: int) -> np.ndarray:
        folded = [
            np.bitwise_xor.reduce(
                data[offsets[row] : offsets[row + 1]].reshape(-1, width)
            )
            for row in rows
        ]
        return np.array(folded).view(np.uint64)

    for probe_width, target_width in itertools.product(
        np.unique(widths[probes]), np.unique(widths[targets])
    ):
        probe_rows, target_rows = (
            probes[widths[probes] == probe_width],
            targets[widths[targets] == target_width],
        )
        probe_bitmaps, target_bitmaps = (
            fold_bitmaps(rows, min(probe_width, target_width))
            for rows in (probe_rows, target_rows)
        )
        for probe, bitmap in zip(probe_rows, probe_bitmaps):
            hamming_distances = np.bitwise_count(target_bitmaps ^ bitmap).sum(
                axis=1, dtype=np.int64
            )
            min_differences = np.maximum(
                hamming_distances, np.abs(sizes[target_rows] - sizes[probe])
            )
            may_match = min_differences * (100 + threshold_pct) <= (
                sizes[probe] + sizes[target_rows]
            ) * (100 - threshold_pct)
            candidates = target_rows[
                may_match & (components[target_rows] != components[probe])
            ]
            is_candidate[candidates] = True
            is_candidate[probe] |= len(candidates) > 0
    return is_candidate


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def encode_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as compact, collision-free integer IDs, and the per-text offsets."""
    words = split_words(texts, LOWER_CASE)
    offsets = _shingle_offsets(words, size)
    shingles = np.zeros(offsets[-1], np.int64)
    for column in _shingle_columns(
        words, _dictionary_encode(words.spelled()) + 1, size
    ):
        shingles = _dictionary_encode(pa.array(shingles << 32 | column))
    keys = np.sort(parent_indices(offsets) << 32 | shingles)
    keys = keys.compress(changes(keys))
    return keys & 0xFFFFFFFF, keys.searchsorted(np.arange(len(offsets)) << 32)


def find_spanning_edges(
    texts: pa.Array,
    size: int,
    threshold_pct: int,
    probes: np.ndarray,
    targets: np.ndarray,
    components: np.ndarray,
) -> np.ndarray:
    """Return spanning-forest edges that connect each probe to every target meeting the Jaccard threshold.

    `probes` and `targets` are row indices. Texts with the same label in `components` are already connected.
    Components are merged as edges are found, so there are always fewer edges than texts.
    """
    shingles, offsets = encode_shingle_sets(texts, size)
    sizes = np.diff(offsets)
    components = components.copy()
    edges = [np.empty((0, 2), np.int64)]
    target_shingles = shingles.take(concat_ranges(offsets[targets], sizes[targets]))
    target_starts = sizes_to_offsets(sizes[targets])[:-1]
    in_probe = np.zeros(shingles.max(initial=0) + 1, np.uint8)
    for probe in probes:
        if not (is_disconnected := components[targets] != components[probe]).any():
            continue
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_shingles] = 1
        overlaps = np.add.reduceat(
            in_probe.take(target_shingles), target_starts, dtype=np.int64
        )
        in_probe[probe_shingles] = 0
        matches = targets[
            is_disconnected
            & (
                100 * overlaps
                >= threshold_pct * (len(probe_shingles) + sizes[targets] - overlaps)
            )
        ]
        if len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            edges.append(
                np.column_stack(
                    [np.full(len(first_indices), probe), matches[first_indices]]
                )
            )
            components[np.isin(components, matched_components)] = components[probe]
    return np.concatenate(edges)
