"""Recompression (Jez, 2015): parse word sequences so that identical passages have identical interior symbols.

Each round first replaces every run of a repeated symbol with a single new symbol. It then partitions the
symbols into left and right sets and replaces every adjacent left-right pair with a new symbol. Both steps
are local, so all copies of a passage are compressed identically except at their boundaries.

Each round runs one Spark job that counts adjacent symbols across the corpus and chooses the split used for
all documents. A new symbol's ID is a hash of its components, so every task assigns the same ID without a
shared dictionary.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackpulse.llm.arrays import GOLDEN_GAMMA, changes, mix64, split_batches
from rackpulse.llm.words import PRESERVE_CASE, split_words

# Symbols are assigned left or right by class (the low byte of the ID), which bounds the size of the count matrix.
_NUM_CLASSES = 256


class RecompressionStep(NamedTuple):
    """Result of one run or pair compression: the output symbol IDs and three flags per input symbol."""

    names: np.ndarray
    opens_symbol: np.ndarray
    may_join_previous: np.ndarray | bool
    may_join_next: np.ndarray | bool


def _symbol_classes(symbols: np.ndarray) -> np.ndarray:
    return symbols.astype(np.uint8)


def _compress_runs(symbols: np.ndarray) -> RecompressionStep:
    is_start = changes(symbols)
    run_starts = np.flatnonzero(is_start)
    compressed = symbols[run_starts]
    lengths = np.diff(run_starts, append=len(symbols))
    runs = np.flatnonzero(lengths > 1)
    compressed[runs] = mix64(compressed[runs] + lengths[runs].view(np.uint64))
    return RecompressionStep(compressed, is_start, True, True)


def _compress_pairs(symbols: np.ndarray, left_classes: np.ndarray) -> RecompressionStep:
    is_left = left_classes.take(_symbol_classes(symbols))
    is_start = np.ones(len(symbols), bool)
    is_start[1:] = ~is_left[:-1] | is_left[1:]
    right_indices = np.flatnonzero(~is_start)
    compressed = symbols.copy()
    compressed[right_indices - 1] = mix64(
        symbols[right_indices - 1] * GOLDEN_GAMMA + symbols[right_indices]
    )
    return RecompressionStep(compressed.compress(is_start), is_start, ~is_left, is_left)


def iter_recompression_steps(
    symbols: np.ndarray, class_splits: Sequence[np.ndarray]
) -> Iterator[RecompressionStep]:
    """Yield the run and pair compression steps of each round, given one left-class mask per round."""
    for left_classes in class_splits:
        yield (runs := _compress_runs(symbols))
        yield (pairs := _compress_pairs(runs.names, left_classes))
        symbols = pairs.names


def find_greedy_class_split(pair_counts: np.ndarray) -> np.ndarray:
    """Return a left-class mask that compresses at least a quarter of the adjacent pairs whose classes differ."""
    symmetric_counts = pair_counts + pair_counts.T
    sides = np.zeros(len(pair_counts), np.int64)
    for class_id in np.argsort(-symmetric_counts.sum(axis=1), kind="stable"):
        sides[class_id] = -1 if symmetric_counts[class_id] @ sides > 0 else 1
    is_left = sides > 0
    return (
        is_left
        if pair_counts[is_left][:, ~is_left].sum()
        >= pair_counts[~is_left][:, is_left].sum()
        else ~is_left
    )


def _count_adjacent_classes(
    texts_df: DataFrame, class_splits: Sequence[np.ndarray]
) -> np.ndarray:
    """Count adjacent class pairs after applying the given rounds and the next round's run compression."""

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_CLASSES**2, np.int64)
        for batch in split_batches(batches):
            symbols = split_words(batch["text"], PRESERVE_CASE).hashes()
            for step in iter_recompression_steps(symbols, class_splits):
                symbols = step.names
            classes = _symbol_classes(_compress_runs(symbols).names).astype(np.int64)
            counts += np.bincount(
                classes[:-1] * _NUM_CLASSES + classes[1:], minlength=len(counts)
            )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition_pairs, "cell long, count long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_NUM_CLASSES**2, np.int64)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts.reshape(_NUM_CLASSES, _NUM_CLASSES)


def _core_word_count(window: int) -> int:
    return max(1, window // 2)


def learn_class_splits(texts_df: DataFrame, window: int) -> list[np.ndarray]:
    """Learn one class split per round, stopping before a typical window's interior is exhausted.

    Each round makes about three boundary symbols context-dependent and increases symbol length by a third.
    """
    class_splits = []
    for _ in range(round(math.log(1 + (window - _core_word_count(window)) / 9, 4 / 3))):
        class_splits.append(
            find_greedy_class_split(
                _count_adjacent_classes(texts_df, tuple(class_splits))
            )
        )
    return class_splits


def _hash_symbol_spans(
    symbols: np.ndarray, offsets: np.ndarray, span_starts: np.ndarray, min_words: int
) -> np.ndarray:
    """Hash the shortest symbol span covering `min_words` words from each of the ascending `span_starts`."""
    is_distinct = changes(span_starts)
    positions = span_starts.compress(is_distinct)
    target_ends = offsets.take(positions) + min_words
    hashes = symbols.take(positions)
    active = np.arange(len(positions))
    while len(too_short := np.flatnonzero(offsets.take(positions + 1) < target_ends)):
        active = active[too_short]
        positions = positions[too_short] + 1
        target_ends = target_ends[too_short]
        hashes[active] = hashes[active] * GOLDEN_GAMMA + symbols.take(positions)
    return mix64(hashes).take(np.cumsum(is_distinct) - 1)


def compute_window_cores(
    symbols: np.ndarray,
    windows: np.ndarray,
    size: int,
    class_splits: Sequence[np.ndarray],
) -> np.ndarray:
    """Compute a context-independent core symbol for each window of `size` words.

    A window's interior excludes boundary symbols that could merge with a symbol outside the window.
    Compression steps are applied while the interior covers at least half the window, and the core is a hash of
    a prefix of the last such interior. Identical windows therefore always have the same core, and overlapping
    windows often do.
    """
    min_words = _core_word_count(size)
    cores = np.empty(len(windows), np.uint64)
    offsets = np.arange(len(symbols) + 1)
    active = np.arange(len(windows))
    low = windows
    high = windows + size
    for step in iter_recompression_steps(symbols, class_splits):
        parent = np.cumsum(step.opens_symbol) - 1
        new_offsets = offsets.compress(np.append(step.opens_symbol, True))
        new_low = (parent + step.may_join_previous).take(low)
        new_high = (parent + 1 - step.may_join_next).take(high - 1)
        can_advance = (
            new_offsets.take(new_high) - new_offsets.take(new_low) >= min_words
        )
        finished = np.flatnonzero(~can_advance)
        remaining = np.flatnonzero(can_advance)
        cores[active[finished]] = _hash_symbol_spans(
            symbols, offsets, low[finished], min_words
        )
        symbols = step.names
        offsets = new_offsets
        active = active[remaining]
        low = new_low[remaining]
        high = new_high[remaining]
    cores[active] = _hash_symbol_spans(symbols, offsets, low, min_words)
    return cores
