"""Find each server's top-k peers by CPU load correlation.

An exact result requires an all-pairs comparison. Correlations are computed as matrix products
on tiles of bounded size, and only each server's top-k peers per tile are emitted as rows.
"""

import math
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    row_number,
    sort_array,
    struct,
)

from rackpulse.functions.clock import MINUTE, bucket_index
from rackpulse.model import CPU
from rackpulse.operators.tasks import compare_in_tiles, flatten_lists, portable
from rackpulse.sources.archive import read_timestamped_readings
from rackpulse.sources.workspace import materialize_with_metrics

# Each series is shuffled once per block, so large blocks reduce shuffle volume. Tasks process them in slices.
SERVERS_PER_BLOCK = 4096
_SLICES_PER_BLOCK = 8

# A series whose standard deviation does not exceed this is treated as constant and has no correlation.
_MIN_DEVIATION = 0.01


def _build_load_matrices(
    servers: pd.DataFrame, minutes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a server-by-minute matrix of median-centred loads (zero where missing) and its presence mask."""
    row_idx, flat_minutes = flatten_lists(servers["minutes"])
    col_idx = np.searchsorted(minutes, flat_minutes)
    loads, mask = np.zeros((2, len(servers), len(minutes)))
    # Correlation is shift-invariant, and centring keeps the sums of squares numerically stable.
    loads[row_idx, col_idx] = np.concatenate(
        [series - np.median(series) for series in servers["loads"]]
    )
    mask[row_idx, col_idx] = 1
    return loads, mask


def _correlations(
    left: pd.DataFrame, right: pd.DataFrame, min_minutes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shared-minute counts and pairwise-complete Pearson correlations (NaN if overlap or variance is too low)."""
    minutes = np.unique(np.concatenate([*left["minutes"], *right["minutes"]]))
    (x, mask_x), (y, mask_y) = _build_load_matrices(
        left, minutes
    ), _build_load_matrices(right, minutes)
    n_shared = mask_x @ mask_y.T
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_x = x @ mask_y.T / n_shared
        mean_y = mask_x @ y.T / n_shared
        var_x = x**2 @ mask_y.T / n_shared - mean_x**2
        var_y = mask_x @ (y**2).T / n_shared - mean_y**2
        corr = (x @ y.T / n_shared - mean_x * mean_y) / np.sqrt(var_x * var_y)
    is_comparable = (n_shared >= min_minutes) & (
        np.minimum(var_x, var_y) > _MIN_DEVIATION**2
    )
    return n_shared, np.where(is_comparable, corr, np.nan)


def _top_peers_per_row(
    server_ids: pd.Series,
    peer_ids: pd.Series,
    n_shared: np.ndarray,
    corr: np.ndarray,
    places: int,
) -> pd.DataFrame:
    """Select the top `places` peers per server. Peers arrive sorted by ID, so `argmax` breaks ties by lowest ID."""
    scores = np.fmax(np.round(corr, 6), -np.inf)
    rows = []
    columns = []
    for _ in range(places):
        rows.append(np.flatnonzero(scores.max(axis=1) > -np.inf))
        columns.append(scores.argmax(axis=1)[rows[-1]])
        scores[rows[-1], columns[-1]] = -np.inf
    row_idx = np.concatenate(rows)
    col_idx = np.concatenate(columns)
    top_peers = {
        "server_id": server_ids.to_numpy()[row_idx],
        "peer_id": peer_ids.to_numpy()[col_idx],
        "shared_minutes": n_shared[row_idx, col_idx].astype("int64"),
        "correlation": corr[row_idx, col_idx],
    }
    return pd.DataFrame(top_peers)


def _top_peers(
    left: pd.DataFrame, right: pd.DataFrame, places: int, min_minutes: int
) -> pd.DataFrame:
    n_shared, corr = _correlations(left, right, min_minutes)
    directions = [(left["server_id"], right["server_id"], n_shared, corr)]
    if left is right:
        np.fill_diagonal(corr, np.nan)
    else:
        directions.append((right["server_id"], left["server_id"], n_shared.T, corr.T))
    return pd.concat(
        [_top_peers_per_row(*direction, places) for direction in directions]
    )


@portable
def _top_peers_in_tile(
    left: pd.DataFrame, right: pd.DataFrame, places: int, min_minutes: int, size: int
) -> pd.DataFrame:
    left_slices, right_slices = (
        [side.iloc[start : start + size] for start in range(0, len(side), size)]
        for side in (left, right)
    )
    slice_pairs = (
        combinations_with_replacement(left_slices, 2)
        if left is right
        else product(left_slices, right_slices)
    )
    candidates = pd.concat(
        [_top_peers(*pair, places, min_minutes) for pair in slice_pairs],
        ignore_index=True,
    )
    ranked = candidates.assign(
        distance=-candidates["correlation"].round(6)
    ).sort_values(["distance", "peer_id"])
    return ranked.groupby("server_id").head(places).drop(columns="distance")


def find_peers(
    cpu: DataFrame,
    places: int = 3,
    min_minutes: int = 10,
    servers_per_block: int = SERVERS_PER_BLOCK,
) -> DataFrame:
    """Return each server's most correlated peers among those that share at least `min_minutes` with it."""
    minute = bucket_index(col("sec"), MINUTE).cast("int").alias("minutes")
    minute_means = cpu.groupBy("server_id", minute).agg(avg("cpu_pct").alias("loads"))
    series = minute_means.groupBy("server_id").agg(
        sort_array(collect_list(struct("minutes", "loads"))).alias("day")
    )
    eligible_series = series.where(F.size("day") >= min_minutes).select(
        "server_id", "day.minutes", "day.loads"
    )
    series, fleet_stats = materialize_with_metrics(eligible_series, size=count("*"))
    slice_size = math.ceil(servers_per_block / _SLICES_PER_BLOCK)
    candidates = compare_in_tiles(
        series,
        "server_id",
        lit(max(1, math.ceil(fleet_stats["size"] / servers_per_block))),
        partial(
            _top_peers_in_tile, places=places, min_minutes=min_minutes, size=slice_size
        ),
        "server_id string, peer_id string, shared_minutes long, correlation double",
    )
    rank = row_number().over(
        Window.partitionBy("server_id").orderBy(
            F.round("correlation", 6).desc(), "peer_id"
        )
    )
    ranked = candidates.select(
        "server_id", rank.alias("place"), "peer_id", "shared_minutes", "correlation"
    )
    return ranked.where(col("place") <= places)


def correlated_server_peers(spark: SparkSession, archive: str) -> DataFrame:
    """Find each server's top three peers by CPU load correlation to identify shared workloads."""
    return find_peers(read_timestamped_readings(spark, archive, CPU))
