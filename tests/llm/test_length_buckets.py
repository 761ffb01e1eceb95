import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rackpulse.llm.length_buckets import build_bucketed_batches, find_optimal_boundaries
from rackpulse.llm.tokens import DEFAULT_VOCABULARY
from tests.llm.samples import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    sort_rows,
)


def count_padded_tokens(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(edge for edge in boundaries if edge >= length)
        for length, count in histogram.items()
    )


@pytest.mark.parametrize("buckets", [1, 2, 3, 5, 20])
def test_boundaries_minimize_padding(buckets):
    for seed in range(20):
        rng = random.Random(seed)
        histogram = {
            rng.randint(1, 60): rng.choice([1, 2, 50, 10**12]) for _ in range(10)
        }
        *shorter_lengths, max_length = sorted(histogram)
        candidates = itertools.combinations(
            shorter_lengths, min(buckets - 1, len(shorter_lengths))
        )
        actual = find_optimal_boundaries(histogram, buckets)
        assert len(actual) <= buckets
        assert count_padded_tokens(histogram, actual) == min(
            count_padded_tokens(histogram, (*edges, max_length)) for edges in candidates
        )


def test_batches_contain_each_token_once_and_respect_token_budget(spark):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 120) if doc_id % 3 else "the same text")
        for doc_id in range(900)
    ]
    documents = create_documents_df(spark, rows + edge_case_rows())
    batched_rows = build_bucketed_batches(
        documents, max_length=128, buckets=4, batch_tokens=1000
    ).collect()

    expected = []
    for doc_id, text in rows + edge_case_rows():
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected += [
            (doc_id, offset, token_ids[offset : offset + 128])
            for offset in range(0, len(token_ids), 128)
        ]
    actual = [
        (row.doc_id, row.token_offset, np.frombuffer(row.token_ids, "<u2").tolist())
        for row in batched_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)

    histogram = Counter(len(token_ids) for _, _, token_ids in expected)
    assert sum(row.padded_length for row in batched_rows) == count_padded_tokens(
        histogram, find_optimal_boundaries(histogram, 4)
    )
    batches = defaultdict(list)
    for row in batched_rows:
        assert row.n_tokens == len(row.token_ids) // 2 <= row.padded_length
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, padded_length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * padded_length <= 1000
        )
        assert (
            len(slots) == 1000 // padded_length
            or (batch_id + 1, padded_length) not in batches
        )

    repartitioned_result = build_bucketed_batches(
        documents.repartition(7), max_length=128, buckets=4, batch_tokens=1000
    )
    assert sort_rows(repartitioned_result) == sort_rows(batched_rows)


def test_handles_empty_input_and_rejects_budget_below_max_length(spark):
    assert build_bucketed_batches(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        build_bucketed_batches(
            create_documents_df(spark, []), max_length=100, batch_tokens=99
        )
