"""Vectorized word tokenization and hashing for batches of text, without creating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rackpulse.llm.arrays import (
    GOLDEN_GAMMA,
    as_bytes,
    to_binary_array,
    sizes_to_offsets,
    flatten_text_bytes,
    to_list_array,
    mix64,
    concat_ranges,
)

SPACE = 0x20
_ASCII_WHITE_SPACE = " \t\n\v\f\r"
_ASCII_NON_ALPHANUMERIC = "".join(
    chr(code) for code in range(128) if not chr(code).isalnum()
)

# Words are hashed in 8-byte lanes. Mask n keeps the first n bytes of a lane.
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_MAX_LANE_WORD_BYTES = 32


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    """Build a translation table that maps separators to spaces. Non-ASCII bytes are always part of a word."""
    old, new = (
        (string.ascii_uppercase, string.ascii_lowercase) if lower_case else ("", "")
    )
    return bytes.maketrans(
        (old + separators).encode(), (new + " " * len(separators)).encode()
    )


PRESERVE_CASE = _build_translation_table(_ASCII_WHITE_SPACE, lower_case=False)
LOWER_CASE = _build_translation_table(_ASCII_WHITE_SPACE, lower_case=True)
LOWER_ALPHANUMERIC = _build_translation_table(_ASCII_NON_ALPHANUMERIC, lower_case=True)


class Words(NamedTuple):
    """A tokenized batch. Word i is `data[starts[i]:ends[i]]`, and `bounds` holds the word offsets of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        sizes = self.ends - self.starts
        hashes = mix64(
            (lanes[self.starts] & _LANE_MASKS[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * GOLDEN_GAMMA
        )
        pending_indices = np.flatnonzero(sizes > 8)
        for offset in range(8, _MAX_LANE_WORD_BYTES, 8):
            remaining_bytes = sizes[pending_indices] - offset
            lane = (
                lanes[self.starts[pending_indices] + offset]
                & _LANE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] + lane)
            pending_indices = pending_indices[remaining_bytes > 8]
        for index in pending_indices:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def spelled(self, indices: np.ndarray | None = None) -> pa.LargeBinaryArray:
        """Return the bytes of the words at `indices`, or of all words by default."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary_array(self.data, offsets).take(
            2 * (np.arange(len(self.starts)) if indices is None else indices)
        )

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
        """Group the words at `indices` by `offsets` and join each group with single spaces."""
        return pc.binary_join(
            to_list_array(self.spelled(indices), offsets),
            pa.scalar(b" ", pa.large_binary()),
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every window of `size` words within a text, and the window offsets per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), sizes_to_offsets(counts)


def split_words(texts: pa.Array | pa.ChunkedArray, translation_table: bytes) -> Words:
    """Tokenize the texts using one of the translation tables above. Null texts have no words."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    padded_bytes, offsets = flatten_text_bytes(
        pc.binary_join_element_wise(as_bytes(texts), empty, space)
    )
    data = np.frombuffer(
        padded_bytes.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of `size` words starting at each position. N-grams at the end of the batch are truncated."""
    ngram_hashes = hashes.copy()
    for step in range(1, size):
        ngram_hashes[:-step] *= GOLDEN_GAMMA
        ngram_hashes[:-step] += hashes[step:]
    return mix64(ngram_hashes)
