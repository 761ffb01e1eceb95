"""Build training batches within a token budget, using optimal length buckets to minimize padding."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    get,
    lit,
    row_number,
    shiftright,
    size,
    xxhash64,
)

from rackpulse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from rackpulse.llm.corpus import select_id_and_text
from rackpulse.llm.tokens import END_OF_DOCUMENT, broadcast_encoder
from rackpulse.operators.series import rows_through_current
from rackpulse.sources.workspace import materialize

_TOKENS_PER_SUB_BUCKET = 1 << 24
_MIN_SUB_BUCKETS = 256


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to `buckets` boundaries that minimize padding when each sequence is padded to the next boundary.

    `histogram` maps each length to its sequence count. The dynamic programming solution is exact and
    runs in O(buckets * n^2) time, where n is the number of distinct lengths.
    """
    lengths = sorted(histogram)
    buckets = min(buckets, len(lengths))
    prefix_counts = sizes_to_offsets([histogram[length] for length in lengths])
    # Entry [k, j] holds the minimum padded token count and last split for the j shortest lengths in k buckets.
    min_cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    last_split = np.zeros_like(min_cost)
    min_cost[0, 0] = 0
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (
            prefix_counts[end] - prefix_counts[:end]
        )
        min_cost[1:, end], last_split[1:, end] = costs.min(axis=1), costs.argmin(axis=1)

    boundaries, end = [], len(lengths)
    for remaining_buckets in range(buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = last_split[remaining_buckets, end]
    return boundaries[::-1]


def _encode_sequences(
    documents: DataFrame, encoder: Broadcast, max_length: int
) -> DataFrame:
    """Tokenize each document and split it into consecutive sequences of up to `max_length` tokens."""

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, tokens, bounds in encoder.value.encode(batches):
            counts = -(-np.diff(bounds) // max_length)
            doc_indices = parent_indices(sizes_to_offsets(counts))
            offsets = max_length * concat_ranges(np.zeros_like(counts), counts)
            seq_bounds = np.append(bounds[doc_indices] + offsets, len(tokens))
            columns = [
                doc_ids.take(doc_indices),
                offsets,
                np.diff(seq_bounds),
                to_binary_array(tokens, seq_bounds).cast(pa.binary()),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "token_offset", "n_tokens", "token_ids"]
            )

    return select_id_and_text(documents).mapInArrow(
        encode_and_split,
        "doc_id long, token_offset long, n_tokens long, token_ids binary",
    )


def _rank_within_buckets(sequences: DataFrame, total_tokens: int) -> DataFrame:
    """Add each sequence's `rank` within its bucket, in a pseudorandom order that depends only on the data.

    A skewed bucket may hold most of the corpus, so each is split by hash range into sub-buckets for ranking.
    """
    sub_bucket_bits = (
        max(_MIN_SUB_BUCKETS, total_tokens // _TOKENS_PER_SUB_BUCKET) - 1
    ).bit_length()
    hashed = sequences.withColumn("lot", xxhash64("doc_id", "token_offset", "content"))
    sub_bucketed = hashed.withColumn("lane", shiftright("lot", 64 - sub_bucket_bits))
    running_count = F.sum("count").over(
        rows_through_current(Window.partitionBy("bucket").orderBy("lane"))
    )
    sizes = sub_bucketed.groupBy("bucket", "lane").count()
    offsets = sizes.select(
        "bucket", "lane", (running_count - col("count")).alias("before")
    )
    local_rank = (
        row_number().over(Window.partitionBy("bucket", "lane").orderBy("lot")) - 1
    )
    ranked = sub_bucketed.withColumn("within", local_rank).join(
        offsets, ["bucket", "lane"]
    )
    return ranked.withColumn("rank", col("before") + col("within"))


def build_bucketed_batches(
    documents: DataFrame,
    max_length: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 65536,
    vocabulary: str | None = None,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize the documents and group all tokens into batches of at most `batch_tokens`, including padding.

    Returns one row per sequence: `batch_id` (contiguous from 0), `slot` in that batch, `bucket`, `padded_length`,
    `doc_id`, `token_offset` in the document, `n_tokens`, and unpadded `token_ids`, stored as little-endian
    uint16, or uint32 if the vocabulary requires it. Only a bucket's last batch can be partial.

    Documents longer than `max_length` are split into multiple sequences, never truncated. A null or empty text
    encodes to just `end_id`. Every row is included regardless of its `doc_id`. Empty input produces no batches.
    Columns other than `doc_id` and `text` are ignored.
    """
    if buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "there must be a bucket, and a batch must have room for a sequence of max_length"
        )
    encoder = broadcast_encoder(documents.sparkSession, vocabulary, end_id)
    sequences = materialize(
        _encode_sequences(documents, encoder, max_length).withColumn(
            "content", xxhash64("token_ids")
        )
    )
    encoder.unpersist()

    histogram = dict(sequences.groupBy("n_tokens").count().take(max_length))
    boundaries = np.array(find_optimal_boundaries(histogram, buckets) or [max_length])
    bucket_sizes = np.zeros_like(boundaries)
    np.add.at(
        bucket_sizes, boundaries.searchsorted(list(histogram)), list(histogram.values())
    )
    batch_sizes = batch_tokens // boundaries
    batch_offsets = sizes_to_offsets(-(-bucket_sizes // batch_sizes))

    bucket = size(
        F.filter(lit(boundaries.tolist()), lambda boundary: boundary < col("n_tokens"))
    )
    total_tokens = sum(length * count for length, count in histogram.items())
    ranked = _rank_within_buckets(sequences.withColumn("bucket", bucket), total_tokens)
    padded_length, batch_size, batch_offset = (
        get(lit(values.tolist()), "bucket").cast("long")
        for values in (boundaries, batch_sizes, batch_offsets)
    )
    return ranked.select(
        (batch_offset + call_function("div", col("rank"), batch_size)).alias(
            "batch_id"
        ),
        (col("rank") % batch_size).alias("slot"),
        "bucket",
        padded_length.alias("padded_length"),
        "doc_id",
        "token_offset",
        "n_tokens",
        "token_ids",
    )
