"""Rank servers as likely flood origins using lead-lag relationships between their flood onsets."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    posexplode,
    sort_array,
)

from rackpulse.model import DEFAULT_LIMITS, NET, DEFAULT_WINDOW, Limits
from rackpulse.operators.adjacency import TILE_SCHEMA, Adjacency, pack_edges, pagerank
from rackpulse.operators.tasks import compare_in_tiles, flatten_lists, portable
from rackpulse.plans.alerting.floods import find_flood_onsets
from rackpulse.plans.fleet.patterns import Patterns, group_by_pattern
from rackpulse.sources.archive import read_readings
from rackpulse.sources.workspace import materialize, staging_folder

PATTERNS_PER_BLOCK = 1024


@dataclass(frozen=True)
class FollowRule:
    """A server follows a leader if at least `min_share` of its onsets lag the leader's by 1 to `max_lag_sec` seconds."""

    max_lag_sec: int = 15
    min_share: Fraction = Fraction(1, 10)


DEFAULT_FOLLOW_RULE = FollowRule()


def _find_follower_pairs(
    followers: pd.DataFrame, leaders: pd.DataFrame, rule: FollowRule
) -> np.ndarray:
    """Find (follower, leader) pairs by counting leader onsets in the lookback window of each follower onset.

    A pattern's onsets are more than the maximum lag apart, so no leader is counted twice in one window.
    """
    leader_idx, onsets = flatten_lists(leaders["times"])
    order = onsets.argsort()
    leader_idx = leader_idx[order]
    onsets = onsets[order]

    matched_leaders = []
    for times in followers["times"]:
        ends = onsets.searchsorted(times)
        lengths = ends - onsets.searchsorted(times - rule.max_lag_sec)
        lookback_idx = np.arange(lengths.sum()) + np.repeat(
            ends - lengths.cumsum(), lengths
        )
        match_counts = np.bincount(leader_idx[lookback_idx])
        matched_leaders.append(
            np.flatnonzero(
                match_counts >= max(1, math.ceil(len(times) * rule.min_share))
            )
        )
    src, dst = flatten_lists(matched_leaders)
    return np.stack(
        [followers["node"].to_numpy()[src], leaders["node"].to_numpy()[dst]]
    )


@portable
def _edges_in_tile(
    left: pd.DataFrame, right: pd.DataFrame, rule: FollowRule, size: int
) -> pd.DataFrame:
    directions = [(left, right)] if left is right else [(left, right), (right, left)]
    return pack_edges(
        *np.hstack(
            [_find_follower_pairs(*direction, rule) for direction in directions]
        ),
        size,
    )


def build_follow_edges(
    patterns: Patterns, rule: FollowRule, patterns_per_block: int
) -> DataFrame:
    """Build follower-to-leader edges between patterns, packed in blocks of `patterns_per_block`.

    Each pair of blocks is compared once, regardless of history length, and only onsets within the maximum
    lag are matched. Individual matches and edges are never materialized as rows.
    """
    nodes = patterns.distinct.select(
        "node", "times", floor(col("node") / patterns_per_block).alias("node_block")
    )
    # Node IDs are not contiguous, so assign dense indices to the non-empty blocks. This needs one row per block.
    used_blocks = nodes.agg(sort_array(collect_set("node_block")).alias("in_use"))
    block_lookup = used_blocks.select(
        posexplode("in_use").alias("place", "node_block"),
        F.size("in_use").alias("places"),
    )
    return compare_in_tiles(
        nodes.join(broadcast(block_lookup), "node_block"),
        "node",
        col("places"),
        partial(_edges_in_tile, rule=rule, size=patterns_per_block),
        TILE_SCHEMA,
        block=col("place"),
    )


def rank_origins(
    net: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    rule: FollowRule = DEFAULT_FOLLOW_RULE,
    patterns_per_block: int = PATTERNS_PER_BLOCK,
) -> DataFrame:
    """Score each server with a flood onset by running PageRank on the follower-to-leader graph."""
    if rule.max_lag_sec > DEFAULT_WINDOW.size:
        raise ValueError(
            f"a lag above {DEFAULT_WINDOW.size} seconds would let a server follow itself"
        )
    patterns = group_by_pattern(find_flood_onsets(net, limits), col("sec").cast("int"))
    nodes = patterns.distinct.select("node", "weight")
    with staging_folder(net.sparkSession) as staging:
        edges = build_follow_edges(patterns, rule, patterns_per_block)
        graph = Adjacency.store(edges, patterns_per_block, f"{staging}/adjacency")
        follower_counts = graph.sums(
            nodes.withColumnRenamed("weight", "value"), "followers"
        )
        ranked = materialize(
            nodes.join(pagerank(nodes, graph), "node").join(
                follower_counts, "node", "left"
            )
        )
    return patterns.spread(ranked).select(
        "server_id",
        F.size("times").cast("long").alias("onsets"),
        coalesce("followers", lit(0)).cast("long").alias("followers"),
        (col("score") / col("weight")).alias("score"),
    )


def flood_origin_ranking(spark: SparkSession, archive: str) -> DataFrame:
    """Score each flooded server by how likely it is to be a flood origin."""
    return rank_origins(read_readings(spark, archive, NET))
