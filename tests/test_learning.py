"""Tests for the ML models: example selection, label leakage and accuracy on held-out data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from rackpulse.model import CPU, MEM
from rackpulse.plans.learning import forecasts, incident_models, shapes, workloads
from rackpulse.sources.archive import (
    read_incidents,
    read_valid_percentages,
    read_samples,
)
from tests.comparing import assert_same_table, select
from tests.made_up import clock

_HELD_OUT_MINUTES_SQL = """
    SELECT *, epoch(minute_start)
              > (min(epoch(minute_start)) OVER () + 3 * max(epoch(minute_start)) OVER ()) / 4 AS held_out
    FROM (SELECT server_id, date_trunc('minute', ts) AS minute_start, avg({metric}) AS mean, max({metric}) AS peak
          FROM landed WHERE {metric} BETWEEN 0 AND 100 GROUP BY ALL)"""


def area_under_roc(pdf: pd.DataFrame) -> float:
    assert pdf["score"].between(0, 1).all()
    positives = pdf["label"].sum()
    negatives = (~pdf["label"]).sum()
    return (
        pdf["score"].rank()[pdf["label"]].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def test_incident_labels_match_reported_incidents(spark, archive):
    expected = select(
        archive,
        """SELECT server_id, minute_no, EXISTS (
                      FROM incidents WHERE incidents.server_id = minutes.server_id
                      AND start_sec <= 60 * minute_no + 30 AND 60 * minute_no + 30 < end_sec) AS label
           FROM (SELECT DISTINCT server_id, sec // 60 AS minute_no FROM samples) minutes WHERE minute_no % 20 >= 15""",
    )
    assert_same_table(
        incident_models.incident_detector(spark, archive).drop("score"), expected
    )


def test_incident_detector_meets_auc_threshold(spark, large_archive):
    assert (
        area_under_roc(
            incident_models.incident_detector(spark, large_archive).toPandas()
        )
        > 0.85
    )


def test_cause_classifier_meets_accuracy_threshold(spark, large_archive):
    predictions_pdf = incident_models.incident_cause_classifier(
        spark, large_archive
    ).toPandas()
    assert len(predictions_pdf) >= 200
    assert (
        predictions_pdf["cause"] == predictions_pdf["predicted_cause"]
    ).mean() > 0.78


def test_all_held_out_incidents_are_classified_without_label_leakage(
    spark, awkward_archive
):
    samples_df = read_samples(spark, awkward_archive)
    incidents_df = read_incidents(spark, awkward_archive)
    is_held_out = (pmod("start_sec", lit(1200)) >= 900) & col("cause").isin(
        incident_models.CAUSES
    )
    predictions = incident_models.classify_causes(samples_df, incidents_df).toArrow()
    assert_same_table(
        predictions.drop_columns("predicted_cause"),
        incidents_df.where(is_held_out)["incident_id", "cause"].toArrow(),
    )
    assert set(predictions["predicted_cause"].to_pylist()) <= set(
        incident_models.CAUSES
    )

    relabeled_df = incidents_df.withColumn(
        "cause", when(is_held_out, "overload").otherwise(col("cause"))
    )
    assert_same_table(
        incident_models.classify_causes(samples_df, relabeled_df).drop("cause"),
        predictions.drop_columns("cause"),
    )


def test_forecasts_cover_held_out_minutes(spark, archive):
    expected = select(
        archive,
        f"""WITH minutes AS ({_HELD_OUT_MINUTES_SQL.format(metric="cpu_pct")})
            SELECT own.server_id, own.minute_start, own.mean AS actual_cpu, earlier.mean AS previous_cpu
            FROM minutes own JOIN minutes earlier
              ON earlier.server_id = own.server_id AND earlier.minute_start = own.minute_start - INTERVAL 1 MINUTE
            WHERE own.held_out""",
    )
    assert_same_table(
        forecasts.cpu_next_minute_forecast(spark, archive).drop("forecast_cpu"),
        expected,
    )


@pytest.mark.parametrize("size", ["medium_archive", "large_archive"])
def test_forecast_beats_naive_baseline(spark, request, size):
    forecast_pdf = forecasts.cpu_next_minute_forecast(
        spark, request.getfixturevalue(size)
    ).toPandas()
    assert forecast_pdf["forecast_cpu"].between(0, 100).all()
    rmse = (
        forecast_pdf[["forecast_cpu", "previous_cpu"]]
        .sub(forecast_pdf["actual_cpu"], axis=0)
        .pow(2)
        .mean()
        ** 0.5
    )
    assert rmse["forecast_cpu"] < 0.95 * rmse["previous_cpu"]


def with_last_minute_set_to(readings_df, metric: str, value: float):
    last_minute_start = readings_df.agg(F.max("sec")).first()[0] // 60 * 60
    return readings_df.withColumn(
        metric, when(col("sec") >= last_minute_start, value).otherwise(col(metric))
    )


def test_forecast_has_no_target_leakage(spark, awkward_archive):
    cpu_df = read_valid_percentages(spark, awkward_archive, CPU)
    perturbed_df = forecasts.forecast_cpu(
        with_last_minute_set_to(cpu_df, "cpu_pct", 99.0)
    )
    assert_same_table(
        perturbed_df.drop("actual_cpu"),
        forecasts.forecast_cpu(cpu_df).drop("actual_cpu").toArrow(),
    )


def test_saturation_warnings_cover_held_out_minutes_below_threshold(spark, archive):
    expected = select(
        archive,
        f"""WITH minutes AS ({_HELD_OUT_MINUTES_SQL.format(metric="mem_pct")})
            SELECT own.server_id, own.minute_start, max(later.peak) >= 78.315 AS label
            FROM minutes own JOIN minutes later ON later.server_id = own.server_id
             AND later.minute_start > own.minute_start AND later.minute_start <= own.minute_start + INTERVAL 3 MINUTE
            WHERE own.held_out AND own.peak < 78.315 GROUP BY ALL""",
    )
    assert_same_table(
        forecasts.memory_saturation_warning(spark, archive).drop("score"), expected
    )


def test_saturation_warning_meets_auc_threshold(spark, large_archive):
    assert (
        area_under_roc(
            forecasts.memory_saturation_warning(spark, large_archive).toPandas()
        )
        > 0.73
    )


def test_saturation_warning_has_no_lookahead_leakage(spark, awkward_archive):
    mem_df = read_valid_percentages(spark, awkward_archive, MEM)
    perturbed_df = forecasts.predict_memory_saturation(
        with_last_minute_set_to(mem_df, "mem_pct", 99.0)
    )
    assert_same_table(
        perturbed_df.drop("label"),
        forecasts.predict_memory_saturation(mem_df).drop("label").toArrow(),
    )


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(40):
        distances = ((points[:, None] - rng.choice(points, 5, replace=False)) ** 2).sum(
            axis=2
        )
        for _ in range(30):
            distances = squared_distances(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_workload_clustering_cost_is_close_to_reference_kmeans(spark, archive):
    profiles = workloads.load_profile_clusters(spark, archive).toArrow()
    expected = select(
        archive,
        """SELECT server_id, sec // 600 * 600 AS bucket_start_sec, avg(cpu_pct) AS avg_cpu, avg(mem_pct) AS avg_mem,
                  avg(net_in) AS avg_net_in, avg(net_out) AS avg_net_out, avg(disk_io) AS avg_disk_io
           FROM samples WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL""",
    )
    assert_same_table(profiles.drop_columns("cluster_no"), expected)

    features = profiles.to_pandas().filter(like="avg_").to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = profiles["cluster_no"].to_numpy()
    assert set(labels) == set(range(5))
    distances = squared_distances(points, labels)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert distances[np.arange(len(points)), labels].sum() <= 1.3 * best_kmeans_cost(
        points
    )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, archive_of):
    source_rows = [
        ("01:00:00", f"node-{i}", str(i % 2), "0.1", "7", "7", "7") for i in range(9)
    ]
    rows = workloads.load_profile_clusters(
        spark, archive_of(server_metrics=source_rows)
    ).collect()
    assert (
        len({(row.avg_cpu, row.cluster_no) for row in rows})
        == len({row.cluster_no for row in rows})
        == 2
    )


def test_injected_incident_shapes_are_detected(spark, archive_of):
    rng, source_rows = random.Random(2), []
    for i in range(6):
        leak_start = 600 + 90 * i
        flood_start = 2400 + 60 * i
        for second in range(0, 3600, 10):
            mem_pct = 30 + (second - leak_start) / 10 * (
                leak_start <= second < leak_start + 420
            )
            net_in = (
                8000 if flood_start <= second < flood_start + 120 and i < 4 else 2000
            )
            noisy_values = (
                str(value * rng.gauss(1, 0.02))
                for value in (40, mem_pct, net_in, 900, 700)
            )
            source_rows.append((clock(second), f"node-{i}", *noisy_values))
    rows = shapes.recurring_incident_shapes(
        spark, archive_of(server_metrics=source_rows)
    ).collect()
    stats_by_shape = {
        row.shape: (row.occurrences, row.servers, row.share_under_limits)
        for row in rows
    }
    assert stats_by_shape == {
        "mem_pct ramp, then reset": (6, 6, 1.0),
        "net_in plateau": (4, 4, 0.0),
    }
