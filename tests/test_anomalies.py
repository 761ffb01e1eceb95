"""Test the iterative and matrix-based anomaly detectors against NumPy reference implementations."""

import numpy as np
import pytest

from rackpulse.plans.anomalies import clipping, covariation, trends
from rackpulse.sources.archive import read_table
from tests.comparing import assert_rows, query_values_by_server


def compute_clipped_rows(archive: str) -> list[tuple]:
    sql = """SELECT server_id, net_in FROM cleaned
                   WHERE origin = 'landed' AND server_id IS NOT NULL AND net_in IS NOT NULL"""
    rows = []
    for server_id, readings in query_values_by_server(archive, sql).items():
        inliers, n_iter = readings[:, 0], 0
        while (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 0.001
        ).any():
            inliers, n_iter = inliers[~is_outlier], n_iter + 1
        rows.append(
            (
                server_id,
                len(readings),
                len(inliers),
                n_iter,
                inliers.mean(),
                inliers.mean() + 3 * inliers.std(),
            )
        )
    return rows


def test_clipped_baselines(spark, archive):
    assert_rows(
        clipping.clipped_net_baselines(spark, archive), compute_clipped_rows(archive)
    )


@pytest.mark.parametrize("readings_per_end", [0, 10])
def test_clipping_stays_accurate_with_extreme_outliers_and_multiple_passes(
    spark, archive_of, readings_per_end
):
    base_values = [
        *np.random.default_rng(0).normal(100, 1, 200),
        *np.linspace(103, 104.5, 12),
    ]
    rows = [
        (None, str(outlier), value, 0.0)
        for outlier in (4294967295.0, 1e12, 1e18)
        for value in (*base_values, outlier)
    ]
    # These readings all fall in one bucket, so each clipping iteration needs its own pass over the data.
    rows += [(None, "narrow", 1e6 + value, 0.0) for value in base_values]
    archive = archive_of(net_data=rows)
    actual_df = clipping.compute_clipped_baselines(
        read_table(spark, archive, "net_data"), readings_per_end=readings_per_end
    )
    assert_rows(actual_df, compute_clipped_rows(archive))


def test_clipping_matches_reference_when_readings_exceed_task_limit(
    spark, awkward_archive
):
    net_df = read_table(spark, awkward_archive, "net_data")
    assert_rows(
        clipping.compute_clipped_baselines(net_df, readings_per_end=75),
        compute_clipped_rows(awkward_archive),
    )


def test_clips_single_outlier_from_over_a_million_distinct_readings(spark):
    values = 1000 + np.arange(1_100_000) / 550
    net_df = spark.range(-1, len(values)).selectExpr(
        "'big' AS server_id", "if(id < 0, 1e18, 1000 + id / 550) AS net_in"
    )
    expected = (
        "big",
        len(values) + 1,
        len(values),
        1,
        values.mean(),
        values.mean() + 3 * values.std(),
    )
    assert_rows(clipping.compute_clipped_baselines(net_df), [expected])


def test_clipping_iterates_until_convergence(spark, archive_of):
    tail = [10.0 * 4**power for power in range(25)]
    archive = archive_of(
        net_data=[(None, "tail", value, 0.0) for value in [1.0] * 40 + tail]
    )
    expected = compute_clipped_rows(archive)
    assert expected[0][3] > 20
    assert_rows(clipping.clipped_net_baselines(spark, archive), expected)


def test_multivariate_scores(spark, archive):
    expected = []
    for server_id, rows in query_values_by_server(
        archive, "FROM samples WHERE COLUMNS(*) IS NOT NULL"
    ).items():
        if len(rows) >= 30:
            centred = rows[:, 1:] - rows[:, 1:].mean(axis=0)
            inv_cov = np.linalg.inv(centred.T @ centred / len(rows) + np.eye(5))
            scores = (centred @ inv_cov * centred).sum(axis=1)
            expected += [
                (server_id, int(row[0]), *row[1:], score)
                for row, score in zip(rows, scores)
                if score > 25
            ]
    assert expected
    assert_rows(covariation.multivariate_anomaly_scores(spark, archive), expected)


def split_at_change_points(points: np.ndarray) -> list[np.ndarray]:
    def cost(segment: np.ndarray) -> float:
        return len(segment) * segment[:, 1].var()

    def gain(split: int) -> float:
        return round(cost(points) - cost(points[:split]) - cost(points[split:]), 6)

    best_split = max(range(5, len(points) - 4), key=gain, default=None)
    return (
        split_at_change_points(points[:best_split])
        + split_at_change_points(points[best_split:])
        if best_split and gain(best_split) > 1000
        else [points]
    )


def test_level_shifts(spark, archive):
    sql = """SELECT server_id, epoch_us(date_trunc('minute', ts)), avg(cpu_pct)
                   FROM landed WHERE cpu_pct IS NOT NULL GROUP BY ALL"""
    series = query_values_by_server(archive, sql)
    expected = [
        (
            server_id,
            int(segment[0, 0]),
            int(segment[-1, 0]),
            len(segment),
            segment[:, 1].mean(),
        )
        for server_id, points in series.items()
        for segment in split_at_change_points(points)
    ]
    assert len(expected) > len(series)
    assert_rows(trends.cpu_level_shifts(spark, archive), expected)


def test_rejects_deviation_threshold_that_could_clip_all_readings(spark, empty_archive):
    with pytest.raises(ValueError, match="deviation"):
        clipping.compute_clipped_baselines(
            read_table(spark, empty_archive, "net_data"), deviations=0.5
        )
