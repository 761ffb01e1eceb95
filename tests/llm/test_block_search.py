import math

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from rackpulse.llm.block_search import build_block_index, quantize, search_blocks, top_k
from tests.llm.samples import create_test_df, sort_rows


def create_vectors_df(spark, rows):
    return create_test_df(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def brute_force(
    vectors: dict[int, list], queries: dict[int, list], k: int, skip_own_id: bool
) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        candidates = (
            item
            for item in vectors.items()
            if not (skip_own_id and item[0] == query_id)
        )
        neighbors = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neighbors, 1)
        ]
    return sort_rows(results)


def test_top_k_matches_brute_force_across_partitions_with_ties_and_edge_cases(spark):
    random_vectors = np.random.default_rng(0).integers(-2, 3, (600, 6)).tolist()
    vectors = {
        vec_id - 100: random_vectors[0] if vec_id % 3 == 0 else vec
        for vec_id, vec in enumerate(random_vectors)
    }
    vectors |= {
        700: [],
        710: [1] * 300,
        720: [0] * 6,
        730: [3_000_000_001, 5],
        740: [-2_999_999_999, 7],
    }
    ignored_rows = [
        (None, [1]),
        (800, None),
        (810, [1, None]),
        (820, [2**62]),
        (720, [-1]),
        (710, [1] * 300),
    ]
    df = create_vectors_df(spark, [*vectors.items(), *ignored_rows])
    index = build_block_index(df, block_size=8)
    actual = top_k(
        index,
        df.filter("vec_id % 10 = 0"),
        20,
        True,
        queries_per_part=16,
        blocks_per_part=30,
    )
    assert sort_rows(actual) == brute_force(
        vectors, {n: vec for n, vec in vectors.items() if n % 10 == 0}, 20, True
    )


def test_search_prunes_most_blocks_for_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.integers(-50, 50, (40, 32)), 64, axis=0) + rng.integers(
        -3, 4, (2560, 32)
    )
    vectors = dict(enumerate(points.tolist()))
    queries = {vec_id: vectors[vec_id] for vec_id in range(0, 2560, 100)}
    blocks = build_block_index(
        create_vectors_df(spark, vectors.items()), block_size=16
    ).toArrow()
    actual, num_scored = search_blocks(
        create_vectors_df(spark, queries.items()).toArrow(),
        blocks,
        10,
        skip_own_id=False,
    )
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force(vectors, queries, 10, False)
    ]
    assert sort_rows(zip(*actual.to_pydict().values())) == sort_rows(expected)
    assert num_scored < 0.1 * len(queries) * len(blocks)


def test_top_k_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = create_vectors_df(spark, [(1, [1, 2]), (2, [-3, 1])])
    empty_df = create_vectors_df(spark, [])
    index = build_block_index(df)
    assert sort_rows(top_k(index, df, 5, skip_own_id=True)) == [
        (1, 1, 2, -1),
        (2, 1, 1, -1),
    ]
    assert (
        top_k(index, empty_df, 5).collect()
        == top_k(build_block_index(empty_df), df, 5).collect()
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.0157],
        [],
        None,
        [None],
        [math.nan],
        [1.0, -math.inf],
        [3e38],
    ]
    df = create_test_df(
        spark,
        enumerate(embeddings),
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
    ).orderBy("vec_id")
    actual = [row[0] for row in df.select(quantize(col("embedding"), 64)).collect()]
    assert actual == [[32, -1, 1], [], None, None, None, None, None]
