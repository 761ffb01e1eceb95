"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each vector dimension is treated as a term. The index groups vectors into blocks of consecutive ids and
stores each block's forward index with the maximum and minimum weight of every term. For a given query, these
give an upper bound on every score in the block. Blocks are scored in descending order of upper bound, until the
next bound is below the current k-th best score. Pruning is more effective when a block's vectors are similar.

Queries and index are both split into partitions of bounded size, and each pair of partitions is one unit of work.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from rackpulse.llm.arrays import changes, to_list_array
from rackpulse.sources.workspace import materialize, materialize_with_metrics

_BLOCK_SCHEMA = "first_id long, ids array<long>, highs array<long>, lows array<long>, forward array<long>"
_NO_SCORE = np.iinfo(np.int64).min + 1
_NO_ID = np.iinfo(np.int64).max

# By the Cauchy-Schwarz inequality, vectors with a squared norm below this have scores that fit in 64 bits.
_MAX_SQUARED_NORM = 9.2e18
_MAX_EXACT_FLOAT_INT = 2.0**53
_PAIRS_PER_ROUND = 1 << 16


def quantize(vector: Column, scale: float) -> Column:
    """Map each component x to floor(scale * x). Null for a null vector or a null, non-finite or out-of-range component."""
    scaled = transform(vector, lambda component: component.cast("double") * scale)
    in_range = forall(scaled, lambda component: F.abs(component) < 2.0**62)
    return when(in_range, transform(scaled, lambda component: floor(component)))


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by `vec_id`, keeping the greatest `vector`."""
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, weight: acc + F.pow(weight, 2)
    )
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded to the longest list or `min_width`, whichever is greater."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def build_block_index(vectors: DataFrame, block_size: int = 64) -> DataFrame:
    """Build an index over rows of `vec_id` and an integer `vector`, returned as a DataFrame with one row per block.

    Rows are dropped if their id, vector or any component is null, or if their scores could overflow 64 bits.
    Duplicate ids keep their greatest vector. Missing dimensions are treated as 0. Other columns are ignored.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            weights = _to_padded_matrix(batch["vector"])
            block_starts = np.arange(0, len(ids), block_size)
            num_dims = weights.shape[1]
            id_offsets = np.append(block_starts, len(ids))
            dim_offsets = num_dims * np.arange(len(block_starts) + 1)
            yield pa.record_batch(
                {
                    "first_id": ids[block_starts],
                    "ids": to_list_array(ids, id_offsets),
                    "highs": to_list_array(
                        np.maximum.reduceat(weights, block_starts).ravel(), dim_offsets
                    ),
                    "lows": to_list_array(
                        np.minimum.reduceat(weights, block_starts).ravel(), dim_offsets
                    ),
                    "forward": to_list_array(weights.ravel(), num_dims * id_offsets),
                }
            )

    sorted_df = (
        _get_valid_vectors(vectors)
        .repartitionByRange("vec_id")
        .sortWithinPartitions("vec_id")
    )
    return materialize(sorted_df.mapInArrow(build_blocks, _BLOCK_SCHEMA))


class _TopKCandidates:
    """Running top-k candidates for each query, sorted by descending score."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), _NO_SCORE)
        self.ids = np.full((num_queries, k), _NO_ID)

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge new candidates into the top k. `scores` has one row per query index and one column per id."""
        rows = np.flatnonzero(scores.max(axis=1) >= self.scores[query_indices, -1])
        if len(rows):
            query_indices = query_indices[rows]
            scores = np.hstack([self.scores[query_indices], scores[rows]])
            ids = np.hstack(
                [self.ids[query_indices], np.broadcast_to(ids, (len(rows), len(ids)))]
            )
            top_indices = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
            self.scores[query_indices], self.ids[query_indices] = (
                np.take_along_axis(arr, top_indices, axis=1) for arr in (scores, ids)
            )


def search_blocks(
    queries: pa.Table, blocks: pa.Table, k: int, skip_own_id: bool
) -> tuple[pa.Table, int]:
    """Return each query's top k matches in the blocks, and the number of (query, block) pairs scored.

    Each query visits blocks in its own order. Within a round, queries that need the same block share a matrix product.
    """
    num_dims = max(
        _to_padded_matrix(queries["vector"]).shape[1],
        _to_padded_matrix(blocks["highs"]).shape[1],
    )
    query_matrix, block_max, block_min = (
        _to_padded_matrix(lists, num_dims)
        for lists in (queries["vector"], blocks["highs"], blocks["lows"])
    )
    max_abs_score = np.abs(query_matrix).sum(axis=1, dtype=float).max() * max(
        block_max.max(initial=0), -block_min.min(initial=0)
    )
    dtype, tolerance = (
        (float, 0)
        if max_abs_score < _MAX_EXACT_FLOAT_INT
        else (np.int64, max_abs_score * 1e-9)
    )
    upper_bounds = (
        np.maximum(query_matrix, 0.0) @ block_max.T
        + np.minimum(query_matrix, 0.0) @ block_min.T
        + tolerance
    )
    block_order = np.argsort(-upper_bounds, axis=1)
    upper_bounds = np.take_along_axis(upper_bounds, block_order, axis=1)
    query_matrix = query_matrix.astype(dtype)

    ids = [entry.values.to_numpy() for entry in blocks["ids"]]
    forward_index = [
        entry.values.to_numpy().astype(dtype).reshape(len(vec_ids), -1).T
        for entry, vec_ids in zip(blocks["forward"], ids)
    ]
    query_ids = queries["vec_id"].to_numpy()
    candidates = _TopKCandidates(len(queries), k)
    next_rank = 0
    num_scored = 0
    while True:
        round_slice = slice(
            next_rank,
            next_rank + max(1, min(next_rank, _PAIRS_PER_ROUND // len(queries))),
        )
        query_indices, positions = np.nonzero(
            upper_bounds[:, round_slice] >= candidates.scores[:, -1:]
        )
        if not len(query_indices):
            break
        block_indices = block_order[:, round_slice][query_indices, positions]
        by_block = np.argsort(block_indices, kind="stable")
        group_starts = np.flatnonzero(changes(block_indices[by_block]))
        for block, query_group in zip(
            block_indices[by_block[group_starts]],
            np.split(query_indices[by_block], group_starts[1:]),
        ):
            scores = (
                query_matrix[query_group, : len(forward_index[block])]
                @ forward_index[block]
            ).astype(np.int64)
            if skip_own_id:
                scores[query_ids[query_group, None] == ids[block]] = _NO_SCORE
            candidates.offer(query_group, scores, ids[block])
        next_rank = round_slice.stop
        num_scored = num_scored + len(query_indices)

    has_match = candidates.scores > _NO_SCORE
    columns = (
        np.repeat(query_ids, has_match.sum(axis=1)),
        candidates.ids[has_match],
        candidates.scores[has_match],
    )
    return pa.table(list(columns), ["query_id", "vec_id", "score"]), num_scored


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = False,
    queries_per_part: int = 1024,
    blocks_per_part: int = 512,
) -> DataFrame:
    """Return up to k matches per query, ranked by inner product, as `query_id`, `rank`, `vec_id`, `score`.

    Ties are broken by the smaller `vec_id`. Queries are rows of `vec_id` and `vector`, validated and deduplicated
    as in `build_block_index`. With `skip_own_id`, the vector with the query's own id is excluded.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, metrics = materialize_with_metrics(
        _get_valid_vectors(queries), count=count("*")
    )
    partition_counts = {
        "query_part": metrics["count"] // queries_per_part + 1,
        "index_part": index.count() // blocks_per_part + 1,
    }

    def partition_and_replicate(
        df: DataFrame, key: str, partition_col: str, replica_col: str
    ):
        replica_ids = explode(
            sequence(lit(0).cast("long"), lit(partition_counts[replica_col] - 1))
        )
        return (
            df.withColumn(
                partition_col, pmod(xxhash64(key), partition_counts[partition_col])
            )
            .withColumn(replica_col, replica_ids)
            .groupBy(*partition_counts)
        )

    def search_partition(query_batch: pa.Table, blocks: pa.Table) -> pa.Table:
        if len(query_batch) and len(blocks):
            return search_blocks(query_batch, blocks, k, skip_own_id)[0]
        return pa.table(
            {name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")}
        )

    cogrouped = partition_and_replicate(queries, "vec_id", *partition_counts).cogroup(
        partition_and_replicate(index, "first_id", *reversed(partition_counts))
    )
    candidates_df = cogrouped.applyInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
