"""These tests use made-up words in place of real insults."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rackpulse.llm.toxicity import FtrlLearner, fit_toxicity, score_toxicity
from tests.llm.samples import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    sort_rows,
)

# Phrases containing "blue" and "snarg" are toxic or non-toxic based only on word order.
PHRASES = [
    ("", 0),
    ("snarg blue", 0),
    ("snarg {} blue", 0),
    ("Grumph!", 1),
    ("blue snarg", 1),
    ("blue {} snarg", 1),
]


def example(doc_id: int) -> tuple[int, str, int]:
    phrase, label = PHRASES[doc_id % len(PHRASES)]
    return (
        doc_id,
        f"{generate_text(doc_id, 15)} {phrase.format(generate_text(-doc_id, 1))} {generate_text(doc_id + 10**6, 15)}",
        label,
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    examples = [example(doc_id) for doc_id in range(2000, 8000)]
    documents_df = create_documents_df(
        spark, [row[:2] for row in examples] + edge_case_rows()
    )
    labels = [row[::2] for row in examples] + [
        (1001, 1),
        (1002, 0),
        (1009, 0),
        (1004, None),
        (None, 1),
        (2000, 0),
    ]
    return fit_toxicity(
        documents_df,
        create_labels_df(spark, labels),
        FtrlLearner(bits=20),
        shard_bytes=400_000,
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    held_out = [example(doc_id) for doc_id in range(600)]
    scores = dict(
        score_toxicity(
            create_documents_df(spark, [row[:2] for row in held_out]), model
        ).collect()
    )
    assert (
        np.mean([(scores[doc_id] >= 0.5) == label for doc_id, _, label in held_out])
        >= 0.99
    )
    assert len(model.slots) < 200


def test_edge_case_rows_are_scored_independently_on_full_text(spark, model):
    rows = [
        *edge_case_rows(),
        (1, "calm " * 100_000 + "grumph"),
        (2, "calm " * 100_000),
    ]
    scores = score_toxicity(create_documents_df(spark, rows), model).collect()
    assert sort_rows(scores) == sort_rows(
        (doc_id, model.scores(pa.array([text or ""])).item()) for doc_id, text in rows
    )
    assert dict(scores)[2] < 0.5 < dict(scores)[1]


def test_empty_labels_and_empty_table(spark, model):
    documents_df = create_documents_df(spark, [(1, "text")])
    assert score_toxicity(
        documents_df, fit_toxicity(documents_df, create_labels_df(spark, []))
    ).collect() == [(1, 0.5)]
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


def test_updates_match_reference_ftrl():
    learner = FtrlLearner(alpha=0.5, l1=0.3, l2=0.1, bits=10)
    examples = [example(doc_id) for doc_id in range(60)]
    z, n = defaultdict(float), defaultdict(float)
    for _, text, label in examples:
        feature_indices = learner.features(pa.array([text]))[0]
        x = dict(zip(feature_indices, learner.values(feature_indices)))
        w = {
            i: -(z[i] - math.copysign(0.3, z[i]))
            / ((1 + n[i] ** 0.5) / 0.5 + 0.1)
            * (abs(z[i]) > 0.3)
            for i in x
        }
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - label
        for i, g in ((i, error * x[i]) for i in x):
            z[i] += g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) / 0.5 * w[i]
            n[i] += g * g
    state = np.zeros((1024, 2))
    learner.learn(
        state,
        pa.array([row[1] for row in examples]),
        np.array([row[2] for row in examples]),
    )
    assert state == pytest.approx(np.array([(z[i], n[i]) for i in range(1024)]))
