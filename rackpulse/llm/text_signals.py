"""Language-agnostic document quality signals based on character, word, repetition and line statistics."""

import string

import numpy as np
import pyarrow as pa

from rackpulse.llm.arrays import (
    sizes_to_offsets,
    changes,
    flatten_text_bytes,
    mix64,
    parent_indices,
    iter_text_slices,
)
from rackpulse.llm.words import LOWER_CASE, hash_ngrams, split_words

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "vowels": b"aeiouAEIOU",
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+=@\\^_`|~",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[code in members for members in _BYTE_CLASSES.values()] for code in range(256)],
    float,
)
_BEGINS_WORD = np.array([code > 127 or chr(code).isalpha() for code in range(256)])
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\"'"))
_NGRAM_SIZES = (2, 4, 8)

SIGNALS = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    "non_words",
    "stutter",
    "commonest_word",
    "repeated_words",
    *(f"repeated_{size}_grams" for size in _NGRAM_SIZES),
    "log_line_words",
    "finished_lines",
    "repeated_lines",
)


def _count_hash_occurrences(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    keys = np.sort(text_indices << 40 | (hashes >> np.uint64(24)).view(np.int64))
    run_starts = np.flatnonzero(changes(keys))
    return keys[run_starts] >> 40, np.diff(run_starts, append=len(keys))


def _mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets]) / np.maximum(np.diff(offsets), 1)


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    return (
        counts
        - np.bincount(
            _count_hash_occurrences(parent_indices(offsets), hashes)[0],
            minlength=len(counts),
        )
    ) / np.maximum(counts, 1)


def _compute_batch_signals(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_text_bytes(texts)
    byte_counts = np.array(
        [
            np.bincount(text_bytes, minlength=256)
            for text_bytes in np.split(data, offsets[1:-1])
        ],
        float,
    )
    text_lengths = np.maximum(np.diff(offsets), 1)[:, None]
    entropy = (
        byte_counts / text_lengths * np.log2(text_lengths / np.maximum(byte_counts, 1))
    ).sum(axis=1)

    words = split_words(texts, LOWER_CASE)
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    text_indices = parent_indices(words.bounds)
    term_text_indices, term_counts = _count_hash_occurrences(text_indices, hashes)
    max_term_counts = np.zeros(len(texts), np.int64)
    word_counts = np.maximum(words.counts, 1)
    np.maximum.at(max_term_counts, term_text_indices, term_counts)
    ngrams = (
        (hash_ngrams(hashes, size), *words.windows(size)) for size in _NGRAM_SIZES
    )

    newlines = np.flatnonzero(data == ord("\n"))
    # Account for the extra byte that follows each text in `words.data`.
    newlines += offsets.searchsorted(newlines, "right") - 1
    line_word_offsets = np.union1d(words.starts.searchsorted(newlines), words.bounds)
    text_line_offsets = line_word_offsets.searchsorted(words.bounds)
    line_hashes = mix64(
        np.diff(sizes_to_offsets(hashes.view(np.int64))[line_word_offsets]).view(
            np.uint64
        )
    )
    return np.column_stack(
        [
            byte_counts @ _BYTE_CLASS_MATRIX / text_lengths,
            entropy,
            np.log1p(words.counts),
            _mean(word_lengths, words.bounds),
            _mean(word_lengths <= 3, words.bounds),
            _mean(word_lengths >= 20, words.bounds),
            _mean(~_BEGINS_WORD[words.data[words.starts]], words.bounds),
            _mean(~changes(hashes) & ~changes(text_indices), words.bounds),
            max_term_counts / word_counts,
            (words.counts - np.bincount(term_text_indices, minlength=len(texts)))
            / word_counts,
            *(
                _duplicate_fraction(ngram_hashes[starts], ngram_offsets)
                for ngram_hashes, starts, ngram_offsets in ngrams
            ),
            np.log1p(words.counts / np.maximum(np.diff(text_line_offsets), 1)),
            _mean(
                _ENDS_SENTENCE[words.data[words.ends[line_word_offsets[1:] - 1] - 1]],
                text_line_offsets,
            ),
            _duplicate_fraction(line_hashes, text_line_offsets),
        ]
    )


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Compute one row of `SIGNALS` for each text independently. Null and empty texts produce all zeros."""
    return np.concatenate(
        [
            np.empty((0, len(SIGNALS))),
            *(_compute_batch_signals(texts[span]) for span in iter_text_slices(texts)),
        ]
    )
