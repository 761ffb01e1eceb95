"""Compressed, tiled adjacency matrices and PageRank for potentially dense directed graphs.

Node ids are integers, grouped into blocks of consecutive ids. A tile holds the edges from one block to another,
so a task decompresses at most block size squared edges at a time, and edges are never exploded into rows.
"""

import itertools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    lit,
    struct,
    zip_with,
)

from rackpulse.operators.tasks import portable
from rackpulse.sources.workspace import (
    materialize,
    materialize_with_metrics,
    staging_folder,
)

NODES_PER_BLOCK = 1024
TILE_SCHEMA = "src_block long, dst_block long, cells binary"

# Number of recent PageRank iterations used to extrapolate the starting scores of the next one.
_ITERATION_HISTORY_SIZE = 16


def _compress_cells(cells: np.ndarray) -> bytes:
    return zlib.compress(np.diff(np.sort(cells), prepend=0).astype("<u4").tobytes(), 1)


def _decompress_cells(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(compressed), "<u4").cumsum(dtype=np.int64)


@portable
def pack_edges(
    src: np.ndarray, dst: np.ndarray, size: int = NODES_PER_BLOCK
) -> pd.DataFrame:
    """Pack distinct edges into `TILE_SCHEMA` rows, using blocks of `size` nodes."""
    tiles = pd.Series(src % size * size + dst % size).groupby(
        [src // size, dst // size]
    )
    rows = [(*blocks, _compress_cells(cells.to_numpy())) for blocks, cells in tiles]
    return pd.DataFrame(rows, columns=["src_block", "dst_block", "cells"])


@dataclass(frozen=True)
class Adjacency:
    tiles: DataFrame
    size: int

    @classmethod
    def store(
        cls,
        packed_df: DataFrame,
        size: int = NODES_PER_BLOCK,
        folder: str | None = None,
    ) -> "Adjacency":
        """Merge the partial tiles that `pack_edges` produced across tasks and write each tile once."""

        def merge_tiles(partial_tiles: pd.DataFrame) -> pd.DataFrame:
            return partial_tiles.head(1).assign(
                cells=[
                    _compress_cells(
                        np.concatenate(
                            [
                                _decompress_cells(compressed)
                                for compressed in partial_tiles["cells"]
                            ]
                        )
                    )
                ]
            )

        return cls(
            materialize(
                packed_df.groupBy("src_block", "dst_block").applyInPandas(
                    merge_tiles, TILE_SCHEMA
                ),
                folder,
            ),
            size,
        )

    def sums(self, values: DataFrame, name: str, backwards: bool = False) -> DataFrame:
        """Sum `value` over the in-neighbours (out-neighbours if `backwards`) of each `node` that has any."""
        size, (sender, receiver) = (
            self.size,
            ("src_block", "dst_block")[:: -1 if backwards else 1],
        )

        def compute_partial_sums(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for tiles in batches:
                for block, cells, nodes, node_values in tiles[
                    [receiver, "cells", "node", "value"]
                ].to_numpy():
                    sources, targets = np.divmod(_decompress_cells(cells), size)[
                        :: -1 if backwards else 1
                    ]
                    totals = np.bincount(
                        targets, np.bincount(nodes % size, node_values, size)[sources]
                    )
                    nonzero_indices = np.flatnonzero(totals)
                    yield pd.DataFrame(
                        {
                            "node": block * size + nonzero_indices,
                            "value": totals[nonzero_indices],
                        }
                    )

        blocks = values.groupBy(floor(col("node") / size).alias(sender))
        vectors = blocks.agg(collect_list(struct("node", "value")).alias("own"))
        joined_df = self.tiles.join(vectors, sender).select(
            receiver, "cells", "own.node", "own.value"
        )
        return (
            joined_df.mapInPandas(compute_partial_sums, "node long, value double")
            .groupBy("node")
            .agg(F.sum("value").alias(name))
        )


def _next_scores(scores: DataFrame, graph: Adjacency, pool: float) -> DataFrame:
    """Run one iteration: propagate scores between blocks, add the teleport term `pool`, and solve each block locally.

    Each node's new score is prepended to `results`, and its residual (new minus old `score`) to `moves`.
    """
    size = graph.size
    is_intra_block = col("src_block") == col("dst_block")

    def solve_block(nodes: pd.DataFrame, diagonal_tile: pd.DataFrame) -> pd.DataFrame:
        """Propagate a block's inflow along its internal edges until the scores converge to machine precision."""
        cells = np.concatenate(
            [np.empty(0, np.int64), *map(_decompress_cells, diagonal_tile["cells"])]
        )
        src, dst = (
            pd.Index(nodes["node"] % size).get_indexer(endpoints)
            for endpoints in np.divmod(cells, size)
        )
        edge_weights = nodes["rate"].to_numpy()[src] * nodes["weight"].to_numpy()[dst]
        delta = nodes["inflow"].to_numpy()
        score = delta.copy()
        while np.abs(delta).sum() > np.abs(score).sum() * np.finfo(float).eps:
            delta = np.bincount(dst, delta[src] * edge_weights, len(nodes))
            score += delta
        return nodes.drop(columns="inflow").assign(previous=nodes["score"], score=score)

    contributions = scores.select("node", (col("score") * col("rate")).alias("value"))
    inflow_df = replace(graph, tiles=graph.tiles.where(~is_intra_block)).sums(
        contributions, "inflow"
    )
    inflow = (coalesce("inflow", lit(0.0)) + pool) * col("weight")
    nodes_by_block = (
        scores.join(inflow_df, "node", "left")
        .withColumn("inflow", inflow)
        .groupBy("block")
    )
    updated_scores = nodes_by_block.cogroup(
        graph.tiles.where(is_intra_block).groupBy("src_block")
    ).applyInPandas(solve_block, scores.schema)
    history_entries = {"results": col("score"), "moves": col("score") - col("previous")}
    return updated_scores.withColumns(
        {
            name: F.slice(array_prepend(name, value), 1, _ITERATION_HISTORY_SIZE)
            for name, value in history_entries.items()
        }
    )


def _extrapolate_scores(products: np.ndarray) -> Column:
    """Combine each node's `results` with weights that minimize the residual, given the residuals' inner products."""
    scale = np.sqrt(products[0, 0] / products.diagonal())
    # Residuals can be nearly collinear; regularize the diagonal to keep the system solvable.
    cosines = products * np.outer(scale, scale) / products[0, 0] + 1e-12 * np.eye(
        len(products)
    )
    weights = scale * np.linalg.solve(cosines, scale)
    terms = zip_with(
        "results",
        lit((weights / weights.sum()).tolist()),
        lambda result, weight: result * weight,
    )
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)


def pagerank(
    nodes: DataFrame, graph: Adjacency, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the stationary PageRank `score` of each `node`, normalized to sum to 1.

    A node represents `weight` interchangeable members and receives rank in proportion to that weight. A `damping`
    fraction of its score follows its edges; the rest, or all of it for a dangling node, teleports to all nodes.

    Each block is solved locally within a task, and iterations propagate scores between blocks until the relative
    change is within `tolerance`. The more edges connect nearby node ids, the fewer iterations are needed.

    Error on cycles between blocks decays only by `damping` per iteration, so each iteration starts from an
    extrapolation of recent results (Anderson acceleration). Extrapolation is skipped whenever convergence falls
    behind that rate, which guarantees termination. The teleport term only scales the scores, so it is held
    constant and the scores are normalized at the end.
    """
    (total_weight,) = nodes.agg(F.sum("weight")).first()
    if not total_weight:
        return nodes.select("node", lit(0.0).alias("score"))

    out_weights = graph.sums(
        nodes.withColumn("value", col("weight")), "outgoing", backwards=True
    )
    scores = nodes.join(out_weights, "node", "left").select(
        "node",
        "weight",
        floor(col("node") / graph.size).alias("block"),
        coalesce(damping / col("outgoing"), lit(0.0)).alias("rate"),
        lit(0.0).alias("previous"),
        lit(0.0).alias("score"),
        *(array().cast("array<double>").alias(name) for name in ("results", "moves")),
    )
    residuals = [get("moves", lag) for lag in range(_ITERATION_HISTORY_SIZE)]
    metric_exprs = {
        "total": F.sum("score"),
        "change": F.sum(F.abs(residuals[0])),
        "products": array(*(F.sum(residuals[0] * residual) for residual in residuals)),
    }
    products = np.empty((0, 0))
    with staging_folder(nodes.sparkSession) as staging:
        scores = materialize(scores, f"{staging}/start")
        for iteration in itertools.count():
            updated_scores = _next_scores(scores, graph, 1 / total_weight)
            scores, metrics = materialize_with_metrics(
                updated_scores, f"{staging}/scores-{iteration}", **metric_exprs
            )
            if metrics["change"] <= tolerance * metrics["total"]:
                return materialize(
                    scores.select(
                        "node", (col("score") / metrics["total"]).alias("score")
                    )
                )
            products = np.pad(products, (1, 0))[
                :_ITERATION_HISTORY_SIZE, :_ITERATION_HISTORY_SIZE
            ]
            products[0] = products[:, 0] = metrics["products"][: len(products)]
            if metrics["change"] <= damping**iteration * metrics["total"]:
                scores = scores.withColumn("score", _extrapolate_scores(products))
