import random

import pyarrow as pa
import pytest

from rackpulse.llm.quality import (
    drop_low_quality,
    fit_quality,
    preferences_from_labels,
    score_quality,
)
from rackpulse.llm.text_signals import SIGNALS, compute_text_signals
from tests.llm.samples import (
    create_documents_df,
    create_test_df,
    edge_case_rows,
    generate_text,
    sort_rows,
)


def generate_noisy_text(seed: int, noise_rate: float) -> str:
    """Generate text in which each word is corrupted with probability `noise_rate`."""
    rng = random.Random(seed)
    return " ".join(
        word + "###" * (rng.random() < noise_rate)
        for word in generate_text(seed, 400).split()
    )


def create_preferences_df(spark, rows):
    return create_test_df(spark, rows, winner_id=pa.int64(), loser_id=pa.int64())


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on pairwise preferences only, with the less noisy document winning each pair."""
    rng = random.Random(0)
    documents = create_documents_df(
        spark,
        [(n, generate_noisy_text(n, n / 200)) for n in range(200)] + edge_case_rows(),
    )
    pairs = [sorted(rng.sample(range(200), 2)) for _ in range(1500)]
    pairs += [(None, 1), (1, 1), (1, 9999), (1009, 1002), (3, 1001)]
    return fit_quality(documents, create_preferences_df(spark, pairs))


def test_model_ranks_unseen_documents_by_noise_rate(spark, model):
    unseen = create_documents_df(
        spark, [(n, generate_noisy_text(1000 + n, n / 8)) for n in range(9)]
    )
    assert [
        row.doc_id for row in score_quality(unseen, model).orderBy("score").collect()
    ] == list(range(8, -1, -1))


@pytest.mark.parametrize("reject, rejected", [(0, 0), (0.25, 10), (1, 40)])
def test_drops_exactly_the_lowest_scoring_quantile(spark, model, reject, rejected):
    documents = create_documents_df(
        spark, [(n, generate_noisy_text(2000 + n, n / 40)) for n in range(40)]
    )
    ranked = (
        score_quality(documents, model, reject, pass_mark=0.3)
        .orderBy("strength")
        .collect()
    )
    assert (
        [row.kept for row in ranked]
        == [row.score >= 0.3 for row in ranked]
        == [n >= rejected for n in range(40)]
    )
    filtered = drop_low_quality(documents, model, reject)
    assert filtered.columns == documents.columns
    assert {row.doc_id for row in filtered.collect()} == {
        row.doc_id for row in ranked[rejected:]
    }


def test_keeps_clean_text_that_shares_id_with_noisy_text(spark, model):
    clean = generate_noisy_text(4000, 0)
    noisy = generate_noisy_text(4001, 1)
    rows = [
        (1, clean),
        (1, noisy),
        (None, clean),
        (None, noisy),
        (2, clean),
        (3, noisy),
        (3, noisy),
    ]
    filtered = drop_low_quality(create_documents_df(spark, rows), model)
    assert sort_rows(filtered.select("doc_id", "text")) == sort_rows(
        [(1, clean), (None, clean), (2, clean)]
    )


def test_duplicates_do_not_change_which_documents_are_kept(spark, model):
    rows = [(n, generate_noisy_text(3000 + n, n / 40)) for n in range(40)]
    kept_by_id = dict(
        score_quality(create_documents_df(spark, rows), model)[
            "doc_id", "kept"
        ].collect()
    )
    borderline_row = max(row for row in rows if kept_by_id[row[0]])
    scored_with_duplicates = score_quality(
        create_documents_df(spark, rows + [borderline_row] * 500), model
    )
    assert dict(scored_with_duplicates["doc_id", "kept"].collect()) == kept_by_id


def test_edge_case_rows_are_scored_by_text_only(spark, model):
    scored = score_quality(
        create_documents_df(spark, edge_case_rows()), model
    ).collect()
    expected = [
        (n, model.strengths(compute_text_signals(pa.array([text or ""]))).item())
        for n, text in edge_case_rows()
    ]
    assert sort_rows((row.doc_id, row.strength) for row in scored) == sort_rows(
        expected
    )
    assert all(0 <= row.score <= 1 for row in scored)


def test_keeps_all_documents_without_preferences_and_handles_empty_input(spark, model):
    documents = create_documents_df(spark, edge_case_rows())
    scored = score_quality(
        documents,
        fit_quality(documents, create_preferences_df(spark, [])),
        pass_mark=0.3,
    )
    assert [row.kept and row.score >= 0.3 for row in scored.collect()] == [True] * len(
        edge_case_rows()
    )
    assert score_quality(create_documents_df(spark, []), model).collect() == []


def test_labels_produce_bounded_preference_pairs_covering_each_document(spark):
    def build_pairs(rows: list[tuple], **kwargs) -> list[tuple]:
        return sort_rows(
            preferences_from_labels(
                spark.createDataFrame(rows, "doc_id long, label int"), **kwargs
            )
        )

    labels = [(n, int(n >= 10)) for n in range(100)]
    pairs = build_pairs(
        labels + [(0, 0), (None, 1), (200, None), (201, 0), (201, 1), (202, 7)]
    )
    assert len(pairs) == 200
    assert ({pair[0] for pair in pairs}, {pair[1] for pair in pairs}) == (
        set(range(10, 100)),
        set(range(10)),
    )
    assert len(build_pairs(labels, most_labels=50)) == 100
    assert build_pairs(labels[10:]) == []


def test_text_signals_match_hand_computed_values():
    signals = dict(
        zip(
            SIGNALS,
            compute_text_signals(
                pa.array(["other\n", "Go go home.\n\nGo go home.\n#1 x", None])
            )[1],
        )
    )
    expected = {
        "repeated_words": 4 / 8,
        "stutter": 2 / 8,
        "commonest_word": 4 / 8,
        "non_words": 1 / 8,
    }
    expected |= {
        "repeated_2_grams": 2 / 7,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
        "upper_case": 2 / 29,
    }
    assert {name: signals[name] for name in expected} == pytest.approx(expected)
