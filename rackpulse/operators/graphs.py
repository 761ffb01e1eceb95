"""Connected components of an edge table with integer `src` and `dst` columns.

Union-find runs locally on bounded batches of edges before their results are shuffled, which avoids
most of the distributed iterations. Each iteration is materialized in the shared scratch folder.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, min_by, xxhash64

from rackpulse.operators.tasks import portable
from rackpulse.sources.workspace import (
    materialize,
    materialize_with_metrics,
    staging_folder,
)


@portable
def least_connected(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node id in the connected component of each node from 0 to size - 1."""
    root = np.arange(size)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root


@portable
def _find_batch_representatives(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Map each node to the node with the lowest hash (`lot`) in its component within a batch of edges."""
    for edges in batches:
        endpoints = [
            edges[[endpoint, f"{endpoint}_lot"]].set_axis(["node", "lot"], axis=1)
            for endpoint in ("src", "dst")
        ]
        ranked_nodes = (
            pd.concat(endpoints).drop_duplicates("node").sort_values(["lot", "node"])
        )
        nodes = pd.Index(ranked_nodes["node"])
        root = least_connected(
            len(nodes), nodes.get_indexer(edges["src"]), nodes.get_indexer(edges["dst"])
        )
        yield pd.DataFrame(
            {
                "node": nodes,
                "leader": nodes[root],
                "lot": ranked_nodes["lot"].to_numpy()[root],
            }
        )


def _map_to_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    joined_df = df.join(
        representatives.withColumnRenamed("node", column), column, "left"
    )
    return joined_df.withColumn(column, coalesce("leader", column)).drop("leader")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with the id of its connected `component`.

    Each iteration hashes the nodes and contracts each into the locally connected node with the lowest hash.
    Reseeding the hash every iteration collapses long chains in a logarithmic number of iterations, as in
    "Connected Components at Scale via Local Contractions" (Lacki, Mirrokni and Wlodarczyk, 2018).
    """
    labels = nodes.select("node", col("node").alias("component"))
    with staging_folder(nodes.sparkSession) as staging:
        for iteration in itertools.count():
            remaining_edges = (
                edges.where(col("src") != col("dst")).select("src", "dst").distinct()
            )
            edges, metrics = materialize_with_metrics(
                remaining_edges, f"{staging}/edges-{iteration}", edges=count("*")
            )
            if not metrics["edges"]:
                return materialize(labels)
            hashed_edges = edges.withColumns(
                {
                    f"{endpoint}_lot": xxhash64(endpoint, lit(iteration))
                    for endpoint in ("src", "dst")
                }
            )
            candidates = hashed_edges.mapInPandas(
                _find_batch_representatives, "node long, leader long, lot long"
            )
            best_candidates = candidates.groupBy("node").agg(
                min_by("leader", "lot").alias("leader")
            )
            representatives = materialize(
                best_candidates, f"{staging}/leaders-{iteration}"
            )
            labels = _map_to_representatives(labels, "component", representatives)
            edges = _map_to_representatives(
                _map_to_representatives(edges, "src", representatives),
                "dst",
                representatives,
            )
