"""Rank documents by quality with a Bradley-Terry model and reject the lowest quantile.

A document's strength is a weighted sum of its features. The probability that it is preferred to another is the
logistic function of their strength difference, so the weights are fitted with logistic loss on the feature
differences of preference pairs. Features are linear ramps between quantiles of the `compute_text_signals` output.
This lets the model penalize both extremes of a signal and bounds the strength of out-of-distribution texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from rackpulse.llm.arrays import to_list_array, sigmoid
from rackpulse.llm.corpus import sample_consistent_labels, select_id_and_text
from rackpulse.llm.text_signals import SIGNALS, compute_text_signals
from rackpulse.operators.ranks import compute_order_statistics
from rackpulse.sources.workspace import materialize_with_metrics

_NUM_SEGMENTS = 12
_PAIRS_PER_BATCH = 4096
_MAX_ITERATIONS = 50
_NO_CUTOFF_MARGIN = 1.0


@dataclass(frozen=True)
class QualityModel:
    """Additive model with one piecewise linear function per signal, defined by `knots` and `heights`.

    Pairs determine only strength differences, so strengths are calibrated to the log-odds that a training
    document wins most of its comparisons.
    """

    knots: np.ndarray
    heights: np.ndarray

    def strengths(self, signals: np.ndarray) -> np.ndarray:
        return sum(
            np.interp(*curve) for curve in zip(signals.T, self.knots, self.heights)
        )

    def strength(self, text: Column) -> Column:
        def compute_strengths(texts: pa.Array) -> pa.Array:
            return pa.array(self.strengths(compute_text_signals(texts)))

        return arrow_udf(compute_strengths, "double")(text.cast("string"))


def preferences_from_labels(
    labels: DataFrame, most_labels: int = 30_000, pairs_per_doc: int = 2
) -> DataFrame:
    """Build (`winner_id`, `loser_id`) pairs from up to `most_labels` rows with a `doc_id` and a `label` of 1 or 0.

    Each document is paired with `pairs_per_doc` documents of the opposite label, so the pair count grows linearly.
    Null and conflicting labels are ignored. If only one class is present, no pairs are returned.
    """
    label_window = Window.partitionBy("label")
    indexed = sample_consistent_labels(labels, most_labels).select(
        "doc_id",
        "label",
        (row_number().over(label_window.orderBy(xxhash64("doc_id"))) - 1).alias("seat"),
        (
            count("*").over(Window.partitionBy(lit(0))) - count("*").over(label_window)
        ).alias("others"),
    )
    match_indices = sequence(
        col("seat") * pairs_per_doc, col("seat") * pairs_per_doc + pairs_per_doc - 1
    )
    match_keys = indexed.filter("others > 0").select(
        col("doc_id").alias("challenger"),
        (1 - col("label")).alias("label"),
        explode(transform(match_indices, lambda index: index % col("others"))).alias(
            "seat"
        ),
    )
    pairs = match_keys.join(indexed, ["label", "seat"])
    match_is_positive = col("label") == 1
    return pairs.select(
        when(match_is_positive, col("doc_id"))
        .otherwise(col("challenger"))
        .alias("winner_id"),
        when(match_is_positive, col("challenger"))
        .otherwise(col("doc_id"))
        .alias("loser_id"),
    )


def _collect_signals(
    documents: DataFrame, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ids that have a text, in ascending order, with their signals. Texts are not shuffled or collected."""

    def compute_signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signals = to_list_array(
                compute_text_signals(batch["text"]).ravel(),
                len(SIGNALS) * np.arange(len(batch) + 1),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "signals": signals})

    ids_df = documents.sparkSession.createDataFrame(pa.table({"doc_id": doc_ids}))
    texts = (
        select_id_and_text(documents)
        .dropna()
        .join(broadcast(ids_df), "doc_id", "left_semi")
    )
    signals_df = texts.mapInArrow(compute_signals, "doc_id long, signals array<double>")
    table = (
        signals_df.groupBy("doc_id")
        .agg(F.max("signals").alias("signals"))
        .toArrow()
        .sort_by("doc_id")
    )
    return table["doc_id"].to_numpy(), table[
        "signals"
    ].combine_chunks().flatten().to_numpy().reshape(-1, len(SIGNALS))


def _fit_logistic(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights by Newton's method on the L2-regularized logistic loss of `features[winners] - features[losers]`."""

    def margins(weights: np.ndarray) -> np.ndarray:
        scores = features @ weights.astype(features.dtype)
        return (scores[winners] - scores[losers]).astype(float)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -margins(weights)).sum() + penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        residuals = sigmoid(-margins(weights))
        gradient = penalty * weights
        hessian = penalty * np.eye(len(weights))
        for start in range(0, len(winners), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            differences = (features[winners[batch]] - features[losers[batch]]).astype(
                float
            )
            gradient -= residuals[batch] @ differences
            differences *= np.sqrt(residuals[batch] * (1 - residuals[batch]))[:, None]
            hessian += differences.T @ differences
        step = np.linalg.solve(hessian, gradient)
        while gradient @ step > 1e-3 and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if gradient @ step <= 1e-3:
            break
    return weights


def _fit_pairwise_model(
    signals: np.ndarray, winners: np.ndarray, losers: np.ndarray, penalty: float
) -> QualityModel:
    # Take quantiles over both winners and losers so the minority class is equally represented in the knots.
    knots = np.quantile(
        signals[np.append(winners, losers)],
        np.linspace(0, 1, _NUM_SEGMENTS + 1),
        axis=0,
    ).T
    knots += 1e-9 * np.arange(_NUM_SEGMENTS + 1)
    ramps = np.empty((len(signals), len(SIGNALS), _NUM_SEGMENTS), np.float32)
    for index, signal_knots in enumerate(knots):
        ramps[:, index] = np.clip(
            (signals[:, [index]] - signal_knots[:-1]) / np.diff(signal_knots), 0, 1
        )
    weights = _fit_logistic(ramps.reshape(len(signals), -1), winners, losers, penalty)
    heights = np.pad(
        weights.reshape(len(SIGNALS), _NUM_SEGMENTS).cumsum(axis=1), ((0, 0), (1, 0))
    )

    strengths = QualityModel(knots, heights).strengths(signals)
    midpoint = (strengths[winners].mean() + strengths[losers].mean()) / 2
    outcomes = np.sign(
        np.bincount(winners, minlength=len(signals))
        - np.bincount(losers, minlength=len(signals))
    )
    signed_features = np.vstack(
        [
            np.column_stack([strengths - midpoint, np.ones(len(outcomes))])
            * outcomes[:, None],
            [0, 0],
        ]
    )
    scale, shift = _fit_logistic(
        signed_features,
        np.arange(len(outcomes)),
        np.full(len(outcomes), -1),
        penalty / 100,
    )
    return QualityModel(
        knots, scale * heights + (shift - scale * midpoint) / len(SIGNALS)
    )


def fit_quality(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 60_000,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit a quality model on up to `max_pairs` (`winner_id`, `loser_id`) pairs, sampled by hash.

    Signals are computed on executors, and only they are collected for the fit. Duplicate pairs count each time.
    Pairs with a null id or an id without a text are ignored; if several texts share an id, one is used.
    If no pair is usable, the model assigns every text the same strength.
    """
    pairs = preferences.select(
        col("winner_id").cast("long"), col("loser_id").cast("long")
    ).dropna()
    sampled = (
        pairs.orderBy(xxhash64(*pairs.columns), *pairs.columns)
        .limit(max_pairs)
        .toArrow()
    )
    pair_ids = np.stack([column.to_numpy() for column in sampled.columns])
    doc_ids, signals = _collect_signals(documents, np.unique(pair_ids))
    winners, losers = doc_ids.searchsorted(
        pair_ids[:, np.isin(pair_ids, doc_ids).all(axis=0)]
    )
    if not len(winners):
        return QualityModel(np.zeros((len(SIGNALS), 1)), np.zeros((len(SIGNALS), 1)))
    return _fit_pairwise_model(signals, winners, losers, penalty)


def _compute_strengths_and_cutoff(
    documents: DataFrame, model: QualityModel, reject_fraction: float | None
) -> tuple[DataFrame, float]:
    """Return all strengths and their exact `reject_fraction` quantile, taken midway between adjacent values."""
    if reject_fraction is not None and not 0 <= reject_fraction <= 1:
        raise ValueError("the share to reject must lie between 0 and 1")
    strength = col("strength")
    strengths, metrics = materialize_with_metrics(
        select_id_and_text(documents).select(
            "doc_id", model.strength(col("text")).alias("strength")
        ),
        count=count("*"),
        poor=count_if(strength < 0),
    )
    num_rejected = (
        metrics["poor"]
        if reject_fraction is None
        else round(reject_fraction * metrics["count"])
    )
    ranks = {
        "below": lambda _: lit(max(num_rejected, 1)),
        "above": lambda size: least(lit(num_rejected + 1), size),
    }
    bounds = compute_order_statistics(
        strengths.withColumn("corpus", lit(0)), ["corpus"], "strength", ranks
    ).first()
    if not bounds:
        return strengths, 0.0
    if num_rejected == 0:
        return strengths, min(0.0, bounds["above"] - _NO_CUTOFF_MARGIN)
    if num_rejected == metrics["count"]:
        return strengths, max(0.0, bounds["below"] + _NO_CUTOFF_MARGIN)
    return strengths, (bounds["below"] + bounds["above"]) / 2


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    reject_fraction: float | None = None,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Score all documents and reject the lowest `reject_fraction`, by default those predicted to be low quality.

    Returns one row per input row, regardless of id: `doc_id`, `strength`, `kept`, and `score`, which maps strengths
    to [0, 1] so that the cutoff corresponds to `pass_mark`. Documents tied at the cutoff are all kept.
    Texts are scored in full, and null is treated as empty. Empty input produces no rows; other columns are ignored.
    """
    strengths, cutoff = _compute_strengths_and_cutoff(documents, model, reject_fraction)
    meets_cutoff = col("strength") >= cutoff
    score = pass_mark / (pass_mark + (1 - pass_mark) * exp(cutoff - col("strength")))
    # Clamp so that rounding error cannot push a document at the cutoff below `pass_mark`.
    score = when(meets_cutoff, greatest(score, lit(pass_mark))).otherwise(score)
    return strengths.select(
        "doc_id", "strength", meets_cutoff.alias("kept"), score.alias("score")
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, reject_fraction: float | None = None
) -> DataFrame:
    """Return the rows that `score_quality` keeps, with all columns. Rows are rescored to avoid a shuffle."""
    return documents.filter(
        model.strength(col("text"))
        >= _compute_strengths_and_cutoff(documents, model, reject_fraction)[1]
    )
