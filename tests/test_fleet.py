"""Check that server relationship queries match a brute-force pairwise comparison regardless of tile size."""

import random
from unittest.mock import Mock

import numpy as np
import pytest

from rackpulse.catalog import load_reference_sql
from rackpulse.model import CPU, NET
from rackpulse.operators import adjacency
from rackpulse.operators.adjacency import TILE_SCHEMA, Adjacency, pack_edges, pagerank
from rackpulse.operators.graphs import connected_components
from rackpulse.plans.fleet import flood_groups, flood_origins, peers
from rackpulse.plans.fleet.patterns import group_by_pattern
from rackpulse.sources.archive import read_readings, read_timestamped_readings
from tests.comparing import (
    assert_rows,
    assert_same_table,
    run_sql,
    query_values_by_server,
)
from tests.made_up import clock


def compute_pagerank(adj_matrix: np.ndarray) -> np.ndarray:
    num_nodes = len(adj_matrix)
    out_edges = np.where(adj_matrix.any(axis=1, keepdims=True), adj_matrix, True)
    transition_matrix = out_edges / out_edges.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )


def rank_incident_origins(archive: str) -> list[tuple]:
    onsets = query_values_by_server(archive, "SELECT server_id, sec FROM onsets")

    def is_follower(follower_onsets: np.ndarray, leader_onsets: np.ndarray) -> bool:
        lags = follower_onsets - leader_onsets.T
        return 10 * ((lags >= 1) & (lags <= 15)).any(axis=1).sum() >= len(
            follower_onsets
        )

    adj_matrix = np.array(
        [[is_follower(src, dst) for dst in onsets.values()] for src in onsets.values()]
    )
    return list(
        zip(
            onsets,
            map(len, onsets.values()),
            adj_matrix.sum(axis=0),
            compute_pagerank(adj_matrix),
        )
    )


@pytest.fixture(scope="module")
def attacked_archive(archive_of) -> str:
    """Build an archive where a third of the servers share identical flood times and the rest vary in frequency."""
    rng = random.Random(5)
    floods = {f"twin-{i}": [600, 1200, 1800] for i in range(60)}
    floods |= {f"once-{i}": [605] for i in range(10)}
    floods |= {
        f"node-{i}": rng.sample(range(3000), rng.choice([1, 2, 3, 4, 15, 40]))
        for i in range(110)
    }
    return archive_of(
        net_data=[
            (clock(sec), server, 9000.0, 0.0)
            for server, times in floods.items()
            for sec in times
        ]
    )


def test_flood_origins_match_reference(spark, archive):
    assert_rows(
        flood_origins.flood_origin_ranking(spark, archive),
        rank_incident_origins(archive),
    )


def test_flood_origins_across_tiles_with_deduplicated_patterns(spark, attacked_archive):
    ranked_df = flood_origins.rank_origins(
        read_readings(spark, attacked_archive, NET), patterns_per_block=16
    )
    assert_rows(ranked_df, rank_incident_origins(attacked_archive))


def test_long_flood_histories_are_compared_once_per_block_pair(spark):
    rng = random.Random(6)
    onsets = [
        (f"node-{i}", 600 * flood_idx + rng.randrange(40))
        for i in range(32)
        for flood_idx in rng.sample(range(140), 70)
    ]
    events_df = spark.createDataFrame(onsets, "server_id string, sec int")
    tiles_df = flood_origins.build_follow_edges(
        group_by_pattern(events_df, events_df.sec),
        flood_origins.DEFAULT_FOLLOW_RULE,
        16,
    )
    assert sorted(tiles_df["src_block", "dst_block"].collect()) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]


def test_flood_groups_across_tiles(spark, attacked_archive):
    groups_df = flood_groups.group_flooded_servers(
        read_readings(spark, attacked_archive, NET), patterns_per_block=8
    )
    assert_same_table(
        groups_df,
        run_sql(
            attacked_archive, load_reference_sql(flood_groups.co_flooded_server_groups)
        ),
    )


def test_peers_across_tiles(spark, archive):
    peers_df = peers.find_peers(
        read_timestamped_readings(spark, archive, CPU), servers_per_block=5
    )
    assert_same_table(
        peers_df, run_sql(archive, load_reference_sql(peers.correlated_server_peers))
    )


def test_connected_components_of_long_chains_and_star(spark):
    chain_edges = [(node, node + 1) for node in range(599) if node != 299]
    star_edges = [(600, leaf) for leaf in range(601, 900)]
    edges_df = spark.createDataFrame(
        chain_edges + star_edges, "src long, dst long"
    ).repartition(7)
    components_pdf = connected_components(
        spark.range(901).toDF("node"), edges_df
    ).toPandas()
    stats_pdf = components_pdf.groupby("component")["node"].agg(["min", "max", "size"])
    assert sorted(stats_pdf.itertuples(index=False)) == [
        (0, 299, 300),
        (300, 599, 300),
        (600, 899, 300),
        (900, 900, 1),
    ]


def build_adjacency(spark, adj_matrix: np.ndarray, nodes_per_block: int) -> Adjacency:
    tiles = pack_edges(*adj_matrix.nonzero(), nodes_per_block)
    return Adjacency.store(spark.createDataFrame(tiles, TILE_SCHEMA), nodes_per_block)


def test_pagerank_converges_quickly_on_long_chain(spark, monkeypatch):
    next_scores_spy = Mock(wraps=adjacency._next_scores)
    monkeypatch.setattr(adjacency, "_next_scores", next_scores_spy)
    adj_matrix = np.eye(2000, k=-1, dtype=bool)
    scores_df = pagerank(
        spark.range(2000).selectExpr("id AS node", "1L AS weight"),
        build_adjacency(spark, adj_matrix, 60),
    )
    assert_rows(
        scores_df, list(enumerate(compute_pagerank(adj_matrix))), tolerance=1e-12
    )
    assert 1 < next_scores_spy.call_count < 15


def test_pagerank_converges_quickly_with_cross_block_cycles(spark, monkeypatch):
    next_scores_spy = Mock(wraps=adjacency._next_scores)
    monkeypatch.setattr(adjacency, "_next_scores", next_scores_spy)
    cycle_edges = {0: 10, 10: 0, 1: 11, 11: 21, 21: 1}
    adj_matrix = np.eye(30, dtype=bool)[
        [cycle_edges.get(node, node % 2) for node in range(30)]
    ]
    scores_df = pagerank(
        spark.range(30).selectExpr("id AS node", "1L AS weight"),
        build_adjacency(spark, adj_matrix, 10),
    )
    assert_rows(
        scores_df, list(enumerate(compute_pagerank(adj_matrix))), tolerance=1e-10
    )
    assert next_scores_spy.call_count < 15


def test_pagerank_across_blocks(spark):
    adj_matrix = np.random.default_rng(3).random((60, 60)) < 0.3
    adj_matrix[:5] = False
    nodes_df = spark.range(60).selectExpr("id AS node", "1L AS weight")
    scores_df = pagerank(
        nodes_df, build_adjacency(spark, adj_matrix, 30), tolerance=1e-6
    )
    assert_rows(
        scores_df, list(enumerate(compute_pagerank(adj_matrix))), tolerance=1e-6
    )
