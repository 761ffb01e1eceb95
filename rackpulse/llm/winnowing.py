"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The k-gram with the minimum hash in each window of words is selected as a fingerprint. Two texts that share
a window select the same k-gram, so joining on fingerprints finds every shared window while discarding most
k-grams. Candidate matches are then extended word by word, so hash collisions cannot affect the result.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from rackpulse.llm.arrays import (
    sizes_to_offsets,
    changes,
    to_list_array,
    concat_ranges,
    split_batches,
)
from rackpulse.llm.bloom import build_bloom_filter, build_doc_id_prefilter, may_contain
from rackpulse.llm.corpus import (
    document_join_condition,
    text_digest,
    select_id_and_text,
)
from rackpulse.llm.words import LOWER_ALPHANUMERIC, Words, hash_ngrams, split_words
from rackpulse.sources.workspace import materialize, materialize_with_metrics

# `before` holds the words preceding the k-gram in reverse order; `onward` holds the k-gram and the words after it.
_FINGERPRINTS_SCHEMA = "array<struct<fingerprint: long, stretch: long, position: long, before: string, onward: string>>"


def _ngram_size(winnow_size: int) -> int:
    return winnow_size // 2 + 1


def winnow(
    words: Words, hashes: np.ndarray, winnow_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and hashes of the minimum-hash k-gram per window of `winnow_size` words, rightmost on ties."""
    ngram_hashes = hash_ngrams(
        hashes + np.uint64(winnow_size), _ngram_size(winnow_size)
    )
    window_starts = words.windows(winnow_size)[0]
    min_hashes = ngram_hashes.copy()
    offsets = np.zeros(len(ngram_hashes), np.min_scalar_type(winnow_size))
    for step in range(1, winnow_size - _ngram_size(winnow_size) + 1):
        np.maximum(
            offsets[:-step],
            (ngram_hashes[step:] <= min_hashes[:-step]) * offsets.dtype.type(step),
            out=offsets[:-step],
        )
        np.minimum(min_hashes[:-step], ngram_hashes[step:], out=min_hashes[:-step])
    min_positions = window_starts + offsets[window_starts]
    positions = min_positions.compress(changes(min_positions))
    return positions, ngram_hashes[positions].view(np.int64)


def _choose_winnow_sizes(word_counts: np.ndarray, window: int) -> np.ndarray:
    """Return each item's winnowing window size: `window`, or the largest power of two that fits a shorter item."""
    return np.where(
        word_counts >= window,
        window,
        1 << np.log2(np.maximum(word_counts, 1)).astype(np.int64),
    )


def _attach_context(
    words: Words,
    fingerprints: Sequence[tuple[int, np.ndarray, np.ndarray]],
    window: int,
) -> pa.ListArray:
    """Group (winnow size, positions, hashes) fingerprints by text and attach all words that can share their window."""
    columns = [
        np.stack([np.full(len(indices), winnow_size), indices, hashes])
        for winnow_size, indices, hashes in fingerprints
    ]
    table = np.concatenate([np.empty((3, 0), np.int64), *columns], axis=1)
    winnow_sizes, positions, hashes = table[:, np.argsort(table[1])]
    text_indices = words.bounds.searchsorted(positions, "right") - 1
    max_lookback = window - _ngram_size(winnow_sizes)
    left_sizes = np.minimum(positions - words.bounds[text_indices], max_lookback)
    right_sizes = np.minimum(words.bounds[text_indices + 1] - positions, window)
    fields = {
        "fingerprint": hashes,
        "stretch": winnow_sizes,
        "position": positions - words.bounds[text_indices],
        "before": words.joined(
            -concat_ranges(1 - positions, left_sizes), sizes_to_offsets(left_sizes)
        ).cast(pa.string()),
        "onward": words.joined(
            concat_ranges(positions, right_sizes), sizes_to_offsets(right_sizes)
        ).cast(pa.string()),
    }
    return to_list_array(
        pa.record_batch(fields).to_struct_array(), positions.searchsorted(words.bounds)
    )


def _fingerprint_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"], LOWER_ALPHANUMERIC)
            fingerprints = []
            hashes = words.hashes()
            winnow_size_by_word = np.repeat(
                _choose_winnow_sizes(words.counts, window), words.counts
            )
            for winnow_size in np.unique(winnow_size_by_word).tolist():
                positions, ngram_hashes = winnow(words, hashes, winnow_size)
                size_mask = winnow_size_by_word[positions] == winnow_size
                fingerprints.append(
                    (winnow_size, positions[size_mask], ngram_hashes[size_mask])
                )
            min_match_lengths = np.minimum(words.counts, window)
            item_fingerprints = _attach_context(words, fingerprints, window)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "needed": min_match_lengths,
                    "kept": item_fingerprints,
                }
            )

    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    fingerprinted_df = items.mapInArrow(
        fingerprint_batches, f"item_id string, needed long, kept {_FINGERPRINTS_SCHEMA}"
    )
    return (
        fingerprinted_df.select("item_id", "needed", inline("kept"))
        .drop("position")
        .distinct()
    )


def _scan_documents(
    documents: DataFrame, window: int, winnow_sizes: Sequence[int], bloom: Broadcast
) -> DataFrame:
    """Return each document's `n_words` and the fingerprints that pass the benchmark's Bloom filter."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"], LOWER_ALPHANUMERIC)
            fingerprints = []
            hashes = words.hashes()
            for winnow_size in winnow_sizes:
                positions, ngram_hashes = winnow(words, hashes, winnow_size)
                is_candidate = may_contain(bloom.value, ngram_hashes)
                fingerprints.append(
                    (winnow_size, positions[is_candidate], ngram_hashes[is_candidate])
                )
            batch_with_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(words.counts)
            )
            yield batch_with_counts.append_column(
                "kept", _attach_context(words, fingerprints, window)
            )

    keyed_df = select_id_and_text(documents).withColumn(
        "text_digest", text_digest(col("text"))
    )
    return keyed_df.mapInArrow(
        fingerprint_batches,
        f"doc_id long, text_digest binary, n_words long, kept {_FINGERPRINTS_SCHEMA}",
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Count the leading words that two space-separated strings have in common."""
    word_matches = zip_with(
        split(left, " "), split(right, " "), lambda x, y: x.eqNullSafe(y) & (x != "")
    )
    return array_position(array_append(word_matches, False), False) - 1


def _extend_matches(
    scanned_df: DataFrame, benchmark_fingerprints: DataFrame
) -> DataFrame:
    """Extend fingerprint matches and return the `item_ids` and word indices (`hit`) for each matching document."""
    doc_df = scanned_df.select("row", inline("kept")).alias("ours")
    item_df = benchmark_fingerprints.alias("theirs")
    left_length, right_length = (
        _common_prefix_length(col(f"ours.{side}"), col(f"theirs.{side}"))
        for side in ("before", "onward")
    )
    span = struct(
        (col("position") - left_length).alias("start"),
        (col("position") + right_length).alias("end"),
    )
    candidates = doc_df.join(item_df, "fingerprint").select(
        "row", "item_id", "needed", span.alias("span")
    )
    matches = candidates.filter(col("span.end") - col("span.start") >= col("needed"))
    word_indices = flatten(
        transform(
            collect_set("span"), lambda span: sequence(span["start"], span["end"] - 1)
        )
    )
    return matches.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        sort_array(array_distinct(word_indices)).alias("hit"),
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, threshold_pct: int = 5
) -> DataFrame:
    """Flag the words in each document that are part of a match with `window` consecutive words of a benchmark item.

    Shorter items must match in full. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lowercased. Returns one row per input row: `doc_id`, `text_digest`, `n_words`, `n_hit`, the `spans` of matched
    word indices (end-exclusive), the sorted distinct `item_ids` as strings, and `contaminated`, which is true
    when at least one word, and at least `threshold_pct` percent of all words, are matched.

    Null texts have no words, and empty items match nothing. An item with a null id still matches but is omitted
    from `item_ids`. Each row is evaluated independently on its full text, regardless of its id. An empty benchmark
    flags no documents, empty input returns no rows, and extra columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    benchmark_fingerprints, metrics = materialize_with_metrics(
        _fingerprint_benchmark(benchmark, window),
        stretches=array_join(collect_set("stretch"), " "),
    )
    winnow_sizes = [int(winnow_size) for winnow_size in metrics["stretches"].split()]
    fingerprinted_df = _scan_documents(
        documents,
        window,
        winnow_sizes,
        build_bloom_filter(
            benchmark_fingerprints, col("fingerprint"), bits_per_key=512
        ),
    )
    scanned_df = materialize(
        fingerprinted_df.withColumn("row", monotonically_increasing_id())
    )

    hit_indices = coalesce("hit", array().cast("array<long>"))
    next_indices = transform(hit_indices, lambda index: index + 1)
    starts = array_except(hit_indices, next_indices)
    ends = array_except(next_indices, hit_indices)
    n_hit = size(hit_indices).cast("long")
    return scanned_df.join(
        _extend_matches(scanned_df, benchmark_fingerprints), "row", "left"
    ).select(
        "doc_id",
        "text_digest",
        "n_words",
        n_hit.alias("n_hit"),
        arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= threshold_pct * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, threshold_pct: int = 5
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    contamination_df = find_contamination(documents, benchmark, window, threshold_pct)
    contaminated_keys = materialize(
        contamination_df.filter("contaminated")
        .select("doc_id", "text_digest")
        .distinct()
    )
    is_candidate = build_doc_id_prefilter(contaminated_keys)
    clean_candidates = documents.filter(is_candidate).join(
        contaminated_keys,
        document_join_condition(documents, contaminated_keys),
        "left_anti",
    )
    return documents.filter(~is_candidate).union(clean_candidates)
