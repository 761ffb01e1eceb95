import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from rackpulse.llm.parcels import ShuffleRouter, unpack_records
from rackpulse.llm.recompression import find_greedy_class_split, compute_window_cores
from rackpulse.llm.repeated_passages import remove_repeated_passages
from rackpulse.llm.words import PRESERVE_CASE, split_words
from tests.llm.samples import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    format_spans,
    sort_rows,
)


def brute_force(rows: list[tuple], size: int) -> list[tuple]:
    tokenized = [
        (math.inf if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    min_rank = {}
    for rank, words in sorted(tokenized, reverse=True):
        min_rank |= {
            tuple(words[start : start + size]): rank
            for start in range(len(words) - size + 1)
        }
    results = []
    for (doc_id, text), (rank, words) in zip(rows, tokenized):
        starts = (
            i
            for i in range(len(words) - size + 1)
            if min_rank[tuple(words[i : i + size])] < rank
        )
        dropped = {start + offset for start in starts for offset in range(size)}
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in dropped
        ).decode()
        results.append(
            (
                doc_id,
                deduped_text if dropped else text,
                len(words),
                len(dropped),
                format_spans(dropped),
            )
        )
    return sort_rows(results)


def removed(spark, rows: list[tuple], **kwargs) -> list[tuple]:
    result_df = remove_repeated_passages(create_documents_df(spark, rows), **kwargs)
    return sort_rows(result_df.withColumn("removed", col("removed").cast("string")))


def generate_overlapping_documents(count: int) -> list[tuple]:
    """Generate documents with shuffled IDs from excerpts of shared sources, including runs and short-period repeats."""
    rng = random.Random(7)
    sources = [
        generate_text(1, 300),
        generate_text(2, 300, vocabulary=2),
        generate_text(3, 300, 4),
        "a " * 300,
        "a b " * 150,
        "a a b " * 100,
    ]

    def sample_excerpt() -> str:
        start = rng.randrange(240)
        return " ".join(
            rng.choice(sources).split()[
                start : start + rng.choice([3, 12, 13, 14, 30, 60])
            ]
        )

    doc_ids = rng.sample(range(count), count)
    return [
        (doc_id, f" own{doc_id} ".join(sample_excerpt() for _ in range(4)))
        for doc_id in doc_ids
    ]


@pytest.mark.parametrize("window", [1, 13, 30])
def test_matches_brute_force(spark, window):
    rows = generate_overlapping_documents(120) + edge_case_rows()
    assert removed(spark, rows, window=window) == brute_force(rows, window)


def test_matches_brute_force_with_many_buckets_multi_hop_shuffle_and_skew(spark):
    rows = [
        (doc_id, text + " " + generate_text(9, 60) * (doc_id % 3 == 1))
        for doc_id, text in generate_overlapping_documents(150)
    ]
    assert removed(spark, rows, shelf_bytes=3000, fan_out=4) == brute_force(rows, 13)


def test_removes_only_cross_document_repeats_of_at_least_13_words(spark):
    passage = generate_text(1, 13)
    unshared = generate_text(2, 13)
    rows = [
        (2, f"before {passage} after"),
        (1, passage),
        (3, passage.rsplit(" ", 1)[0]),
        (4, f"{unshared} {unshared}"),
    ]
    assert [(row[0], row[3]) for row in removed(spark, rows)] == [
        (1, 0),
        (2, 13),
        (3, 0),
        (4, 0),
    ]


def test_empty_table(spark):
    assert removed(spark, []) == []


def test_texts_are_shuffled_only_once(spark, small_archive):
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{small_archive}/documents.parquet")
    )
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 50])
def test_window_core_depends_only_on_window_contents(vocabulary):
    class_splits = list(np.random.default_rng(vocabulary).random((4, 256)) < 0.5)
    words = split_words(pa.array([generate_text(0, 400, vocabulary)]), PRESERVE_CASE)
    hashes = words.hashes()
    starts = words.windows(20)[0]
    expected = [
        compute_window_cores(
            hashes[start : start + 20], np.array([0]), 20, class_splits
        )[0]
        for start in starts
    ]
    assert compute_window_cores(hashes, starts, 20, class_splits).tolist() == expected


def test_greedy_class_split_covers_at_least_a_quarter_of_adjacent_pairs():
    pair_counts = np.random.default_rng(0).zipf(1.7, (40, 40)) * (
        1 - np.eye(40, dtype=int)
    )
    is_left = find_greedy_class_split(pair_counts)
    assert 4 * pair_counts[is_left][:, ~is_left].sum() >= pair_counts.sum()


@pytest.mark.parametrize("groups", [1, 5, 25, 26, 125, 1000])
def test_router_delivers_records_to_target_group_with_bounded_fan_out(groups):
    router = ShuffleRouter(groups, fan_out=5)
    dtype = np.dtype([("to", "<u4"), ("value", "<i8")])
    records_by_group = {
        groups // 2: np.array([(dest, -dest) for dest in range(groups)], dtype)
    }
    for hop in range(1, router.hops + 1):
        outgoing = [
            router.send(group, records, hop)
            for group, records in records_by_group.items()
        ]
        assert max(map(len, outgoing)) <= 6
        packed = pa.concat_tables(outgoing)
        records_by_group = {
            group: unpack_records(packed.slice(i, 1), dtype)
            for i, group in enumerate(packed["group"].to_pylist())
        }
    assert {group: records.tolist() for group, records in records_by_group.items()} == {
        dest: [(dest, -dest)] for dest in range(groups)
    }
