"""Group servers that are repeatedly flooded together, so that each attack triggers a single alert."""

from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from rackpulse.functions.clock import MINUTE, bucket_index
from rackpulse.model import DEFAULT_LIMITS, NET, Limits
from rackpulse.operators.graphs import connected_components, least_connected
from rackpulse.operators.tasks import compare_in_tiles, flatten_lists, portable
from rackpulse.plans.fleet.patterns import group_by_pattern
from rackpulse.sources.archive import read_readings
from rackpulse.sources.workspace import materialize

PATTERNS_PER_BLOCK = 1024


def _incidence_matrix(patterns: pd.DataFrame, minutes: np.ndarray) -> np.ndarray:
    row_idx, flat_minutes = flatten_lists(patterns["times"])
    matrix = np.zeros((len(patterns), len(minutes)), dtype="float32")
    matrix[row_idx, np.searchsorted(minutes, flat_minutes)] = 1
    return matrix


@portable
def _links_in_tile(
    left: pd.DataFrame, right: pd.DataFrame, min_shared: int, min_overlap: Fraction
) -> pd.DataFrame:
    """Return at most one edge per pattern, to its component root, preserving the tile's connected components."""
    minutes = np.unique(np.concatenate([*left["times"], *right["times"]]))
    a = _incidence_matrix(left, minutes)
    b = _incidence_matrix(right, minutes)
    intersection = a @ b.T
    union = a.sum(axis=1)[:, None] + b.sum(axis=1) - intersection
    src, dst = np.nonzero(
        (intersection >= min_shared)
        & (intersection * min_overlap.denominator >= union * min_overlap.numerator)
    )
    nodes, node_idx = np.unique(
        np.concatenate([left["node"], right["node"]]), return_inverse=True
    )
    roots = nodes[least_connected(len(nodes), node_idx[src], node_idx[len(left) + dst])]
    return pd.DataFrame({"src": nodes, "dst": roots})[nodes != roots]


def link_patterns(
    patterns: DataFrame, min_shared: int, min_overlap: Fraction, patterns_per_block: int
) -> DataFrame:
    """Build a reduced edge list with the same connected components as the patterns' similarity graph.

    Uses prefix filtering: if two sets must share k minutes, the rarest shared minute cannot be among the k - 1
    most frequent of either. Patterns are compared only on their rarer minutes, and skewed minutes are tiled.
    """
    node_minutes = patterns.select("node", explode("times").alias("minute"))
    # Small enough to broadcast: one row per clock minute, about 6,000 at most.
    minute_counts = broadcast(
        node_minutes.groupBy("minute").agg(count("*").alias("crowd"))
    )
    rarest_first = (
        node_minutes.join(minute_counts, "minute")
        .groupBy("node")
        .agg(sort_array(collect_list(struct("crowd", "minute"))).alias("ranked"))
    )
    size = F.size("ranked")
    required_shared = greatest(
        ceil(size * min_overlap.numerator / min_overlap.denominator), lit(min_shared)
    )
    prefixes = rarest_first.where(size >= min_shared).select(
        "node",
        col("ranked.minute").alias("times"),
        inline(F.slice("ranked", 1, (size - required_shared + 1).cast("int"))),
    )
    return compare_in_tiles(
        prefixes,
        "node",
        ceil(col("crowd") / patterns_per_block),
        partial(_links_in_tile, min_shared=min_shared, min_overlap=min_overlap),
        "src long, dst long",
        within=["minute"],
    )


def group_flooded_servers(
    net: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    min_shared: int = 2,
    min_overlap: Fraction = Fraction(1, 3),
    patterns_per_block: int = PATTERNS_PER_BLOCK,
) -> DataFrame:
    """Transitively group servers with at least `min_shared` common flooded minutes and `min_overlap` Jaccard similarity."""
    flooded = net.where(col("net_in") > limits.net_in)
    patterns = group_by_pattern(flooded, bucket_index(col("sec"), MINUTE).cast("short"))
    edges = link_patterns(
        patterns.distinct, min_shared, min_overlap, patterns_per_block
    )
    components = connected_components(patterns.distinct, edges)
    groups = (
        patterns.distinct.join(components, "node")
        .groupBy("component")
        .agg(
            F.min("first_server").alias("group_id"), F.sum("weight").alias("group_size")
        )
    )
    # Servers with the same pattern are grouped only if that pattern has at least `min_shared` minutes.
    is_linkable = F.size("times") >= min_shared
    return patterns.spread(components.join(materialize(groups), "component")).select(
        "server_id",
        F.size("times").cast("long").alias("flooded_minutes"),
        when(is_linkable, col("group_id"))
        .otherwise(col("server_id"))
        .alias("group_id"),
        when(is_linkable, col("group_size")).otherwise(1).alias("group_size"),
    )


def co_flooded_server_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Assign a common group ID to servers that are repeatedly flooded together, directly or transitively."""
    return group_flooded_servers(read_readings(spark, archive, NET))
