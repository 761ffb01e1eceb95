"""Helpers for running NumPy kernels on bounded-size blocks inside Spark tasks."""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)


def portable(kernel: Callable) -> Callable:
    """Register the kernel's module for pickling by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[kernel.__module__])
    return kernel


@portable
def flatten_lists(lists: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten `lists` into two parallel arrays: source list indices and items."""
    return np.repeat(
        np.arange(len(lists)), [len(items) for items in lists]
    ), np.concatenate(list(lists))


def compare_in_tiles(
    df: DataFrame,
    id_col: str,
    num_blocks: Column,
    compare_fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    within: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Compare all pairs of rows that share the `within` keys, each pair in exactly one `compare_fn` call.

    Rows are hashed into `num_blocks` blocks. Each pair of blocks (a tile) is one unit of work, so a skewed
    group splits into evenly sized tasks. `compare_fn` receives both blocks sorted by `id_col`, or the same
    DataFrame twice for a diagonal tile. It returns only its results; the cross product is never materialized.
    To control which rows share a block, pass a zero-based `block` index to use instead of the hash.
    """

    def compare_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values(id_col)
        low_block = tile["low_block"].iat[0]
        high_block = tile["high_block"].iat[0]
        if low_block == high_block:
            return compare_fn(tile, tile)
        left = tile[tile["block"] == low_block]
        right = tile[tile["block"] == high_block]
        return pd.DataFrame() if left.empty or right.empty else compare_fn(left, right)

    replicated = df.select(
        "*",
        (pmod(xxhash64(id_col), num_blocks) if block is None else block).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other_block"),
    )
    tiles = replicated.withColumns(
        {
            "low_block": least("block", "other_block"),
            "high_block": greatest("block", "other_block"),
        }
    )
    return tiles.groupBy(*within, "low_block", "high_block").applyInPandas(
        compare_tile, schema
    )
