"""Toxicity scoring with logistic regression on hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal (McMahan et al., 2013) uses per-coordinate learning rates, so rare insults are learned
as well as common ones, and its L1 regularization leaves nearly all weights at exactly zero. Executors train
on shards of the labelled texts, and their optimizer states are averaged after every round.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rackpulse.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    mix64,
    parent_indices,
    sigmoid,
    iter_text_slices,
)
from rackpulse.llm.corpus import (
    broadcast_with_code,
    sample_consistent_labels,
    select_id_and_text,
)
from rackpulse.llm.words import LOWER_ALPHANUMERIC, split_words
from rackpulse.sources.workspace import materialize_with_metrics, staging_folder

# Distances between the words of a pair feature: 1 produces bigrams, larger values produce skip-grams.
_WORD_PAIR_DISTANCES = (1, 2, 3)
# Longer words also emit their prefix as a unigram, so the model generalizes across suffixes.
_STEM_BYTES = 5
_BIAS_SLOT = 0

# Most slots occur in only one or two texts and stay far below the L1 threshold. Shards prune them before averaging.
_PRUNE_THRESHOLD = 1 / 8
_STATE_SCHEMA = pa.schema(
    {"slot": pa.int64(), "pull": pa.float64(), "squares": pa.float64()}
)


@dataclass(frozen=True)
class FtrlLearner:
    """FTRL-proximal hyperparameters, feature hashing and update rule.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. Unigrams hash into the
    lower half of the `2 ** bits` slots with value 1. Word pairs, which are far more numerous and mostly
    noise, hash into the upper half with value `pair_value`. Features are deduplicated within each text.
    """

    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0
    bits: int = 22
    pair_value: float = 0.25

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct feature slots as a flat array, with per-text offsets."""
        words = split_words(texts, LOWER_ALPHANUMERIC)
        half_size = 1 << self.bits - 1
        hashes = words.hashes()
        text_keys = parent_indices(words.bounds) << self.bits
        shift = np.uint64(65 - self.bits)
        base_keys = np.arange(len(texts) + 1) << self.bits
        long_word_indices = np.flatnonzero(words.ends - words.starts > _STEM_BYTES)
        stem_hashes = mix64(
            words._replace(
                starts=words.starts[long_word_indices],
                ends=words.starts[long_word_indices] + _STEM_BYTES,
            ).hashes()
        )
        keys = [
            base_keys[:-1] + _BIAS_SLOT,
            text_keys + (hashes >> shift).view(np.int64),
            text_keys[long_word_indices] + (stem_hashes >> shift).view(np.int64),
        ]
        for distance in _WORD_PAIR_DISTANCES:
            slots = half_size + (
                mix64(
                    hashes[:-distance] * GOLDEN_GAMMA
                    + hashes[distance:]
                    + np.uint64(distance > 1)
                )
                >> shift
            )
            keys.append(
                (text_keys[distance:] + slots.view(np.int64))[
                    text_keys[distance:] == text_keys[:-distance]
                ]
            )
        keys = np.sort(np.concatenate(keys))
        keys = keys.compress(changes(keys))
        return keys & 2 * half_size - 1, keys.searchsorted(base_keys)

    def values(self, slots: np.ndarray) -> np.ndarray:
        return np.where(slots >> self.bits - 1, self.pair_value, 1.0)

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the paper's accumulators: `z` (adjusted gradients) and `n` (squared gradients)."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(self, state: np.ndarray, texts: pa.Array, labels: np.ndarray) -> None:
        """Update `state` in place, one example at a time. It holds one (z, n) row per slot."""
        for batch_slice in iter_text_slices(texts):
            slots, offsets = self.features(texts[batch_slice])
            for active_slots, label in zip(
                np.split(slots, offsets[1:-1]), labels[batch_slice]
            ):
                (z, n), values = state.take(active_slots, axis=0).T, self.values(
                    active_slots
                )
                weights = self.weights(z, n)
                gradient = (sigmoid(weights @ values) - label) * values
                updated_n = n + gradient**2
                state[active_slots, 0] = (
                    z
                    + gradient
                    - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
                )
                state[active_slots, 1] = updated_n


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of nonzero `weights` and their `slots`. Its size is bounded by the learner's slot count."""

    learner: FtrlLearner
    slots: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        contributions = np.zeros(1 << self.learner.bits, np.float32)
        contributions[self.slots] = self.weights * self.learner.values(self.slots)
        margins = np.empty(len(texts))
        for batch_slice in iter_text_slices(texts):
            slots, offsets = self.learner.features(texts[batch_slice])
            margins[batch_slice] = np.add.reduceat(
                contributions.take(slots).astype(float), offsets[:-1]
            )
        return sigmoid(margins)


def _train_round(
    examples_df: DataFrame,
    learner: FtrlLearner,
    state: pa.Table,
    n_shards: int,
    n_epochs: int,
) -> pa.Table:
    """Train each shard starting from `state` and average the results. A state has at most one row per slot."""
    state_bc = examples_df.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = np.zeros((1 << learner.bits, 2), np.float32)
        shard = shard.sort_by("lot")
        slots, *accumulators = (column.to_numpy() for column in state_bc.value.columns)
        local_state[slots] = np.column_stack(accumulators)
        for _ in range(n_epochs):
            learner.learn(local_state, shard["text"], shard["label"].to_numpy())
        slots = np.flatnonzero(
            np.maximum(np.abs(local_state[:, 0]), np.sqrt(local_state[:, 1]))
            > _PRUNE_THRESHOLD * learner.l1
        )
        return pa.table([slots, *local_state[slots].T], schema=_STATE_SCHEMA)

    shard_groups = examples_df.withColumn("shard", pmod("lot", lit(n_shards))).groupBy(
        "shard"
    )
    mean_exprs = ((F.sum(name) / n_shards).alias(name) for name in ("pull", "squares"))
    averaged_state = (
        shard_groups.applyInArrow(train_shard, from_arrow_schema(_STATE_SCHEMA))
        .groupBy("slot")
        .agg(*mean_exprs)
        .toArrow()
    )
    state_bc.unpersist()
    return averaged_state


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    learner: FtrlLearner = FtrlLearner(),
    max_labels: int = 50_000,
    shard_bytes: int = 24 << 20,
    n_rounds: int = 2,
    n_epochs: int = 2,
) -> ToxicityModel:
    """Fit a model on the full texts of up to `max_labels` hash-sampled rows of `doc_id` and `label` (1 = toxic).

    Each of the `n_rounds` reshuffles the texts into shards of about `shard_bytes` and trains each for `n_epochs`.
    Null or conflicting labels, null ids and null texts are dropped, and rows are deduplicated.
    With no training examples, every text scores 0.5.
    """
    labelled_df = (
        select_id_and_text(documents_df)
        .dropna()
        .join(broadcast(sample_consistent_labels(labels_df, max_labels)), "doc_id")
        .distinct()
    )
    state = _STATE_SCHEMA.empty_table()
    with staging_folder(documents_df.sparkSession) as staging_dir:
        examples_df, metrics = materialize_with_metrics(
            labelled_df, f"{staging_dir}/examples", size=F.sum(octet_length("text") + 1)
        )
        for round_index in range(n_rounds if metrics["size"] else 0):
            keyed_df = examples_df.withColumn(
                "lot", xxhash64("doc_id", "text", lit(round_index))
            )
            state = _train_round(
                keyed_df, learner, state, -(-metrics["size"] // shard_bytes), n_epochs
            )
    slots, *accumulators = (column.to_numpy() for column in state.columns)
    weights = learner.weights(*accumulators)
    return ToxicityModel(learner, slots[weights != 0], weights[weights != 0])


def score_toxicity(documents_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the full text is toxic, for every input row.

    Rows with null or duplicate ids are kept. Null text is treated as empty and scored by the bias alone.
    Empty input produces no rows. Other columns are ignored.
    """
    model_bc = broadcast_with_code(documents_df.sparkSession, model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model_bc.value.scores(texts))

    return select_id_and_text(documents_df).select(
        "doc_id", arrow_udf(score, "double")("text").alias("score")
    )
