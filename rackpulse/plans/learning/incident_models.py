"""Supervised models for incident detection and cause classification, trained on operators' incident reports.

Both models use metrics relative to each server's own baseline, so that they generalise across
server types. The last five of every twenty minutes are held out.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    explode,
    get,
    lag,
    lead,
    lit,
    median,
    percentile,
    pmod,
    regr_slope,
    when,
)

from rackpulse.functions.clock import (
    MINUTE,
    bucket_index,
    floor_to_multiple,
    clamp_to_clock_range,
)
from rackpulse.model import METRICS
from rackpulse.operators.series import with_interval_coverage
from rackpulse.operators.windows import sequence_or_null
from rackpulse.plans.learning.training import (
    RANDOM_SEED,
    build_random_forest,
    predict_held_out,
)
from rackpulse.sources.archive import read_incidents, read_samples
from rackpulse.sources.workspace import materialize

CAUSES = ["cpu_spike", "memory_leak", "overload", "flood", "disk_thrash"]

_SLOT_SEC = 20


def _is_held_out(second: Column) -> Column:
    return pmod(second, lit(20 * MINUTE)) >= 15 * MINUTE


def _usual(metric: str) -> Column:
    """Return a server's baseline across its time buckets; below the median, as incidents only increase metrics."""
    return percentile(metric, 0.3).over(Window.partitionBy("server_id"))


def detect_incident_minutes(samples: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return the held-out server minutes with their `label` and a `score` for an active incident at mid-minute."""
    is_mid_minute = (col("sec") % MINUTE).between(15, 45)
    minute_stats = samples.groupBy(
        "server_id", bucket_index(col("sec"), MINUTE).alias("minute_no")
    ).agg(
        *(
            coalesce(avg(when(is_mid_minute, col(metric))), avg(metric)).alias(metric)
            for metric in METRICS
        ),
        *(F.min(metric).alias(f"{metric}_low") for metric in METRICS),
    )
    server_window = Window.partitionBy("server_id").orderBy("minute_no")
    features = {}
    for metric in METRICS:
        value = col(metric)
        baseline = col(f"{metric}_usual")
        features[f"{metric}_excess"] = value - baseline
        features[f"{metric}_lasting_excess"] = col(f"{metric}_low") - baseline
        features[f"{metric}_trend"] = lead(value).over(server_window) - lag(value).over(
            server_window
        )
    features_df = minute_stats.withColumns(
        {f"{metric}_usual": _usual(metric) for metric in METRICS}
    ).withColumns(features)

    minute_start = col("minute_no") * MINUTE
    feature_cols = [*METRICS, *features]
    labelled_df = with_interval_coverage(
        features_df.select("server_id", "minute_no", *feature_cols),
        minute_start + MINUTE // 2,
        incidents,
    )
    examples = materialize(labelled_df).withColumn(
        "held_out", _is_held_out(minute_start)
    )
    predictions = predict_held_out(
        examples, feature_cols, col("covered"), build_random_forest(), untrained=0.5
    )
    return predictions.select(
        "server_id",
        "minute_no",
        col("covered").alias("label"),
        col("prediction").alias("score"),
    )


def incident_detector(spark: SparkSession, archive: str) -> DataFrame:
    """Predict the incident probability of each held-out server minute, as an alternative to fixed thresholds."""
    return detect_incident_minutes(
        read_samples(spark, archive), read_incidents(spark, archive)
    )


def classify_causes(samples: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return the held-out incidents with a `predicted_cause` based on their server's metrics."""
    slot_averages = samples.groupBy(
        "server_id", floor_to_multiple(col("sec"), _SLOT_SEC).alias("slot")
    ).agg(*(avg(metric).alias(metric) for metric in METRICS))
    deviations = slot_averages.withColumns(
        {metric: col(metric) - _usual(metric) for metric in METRICS}
    )

    first_sec = clamp_to_clock_range(col("start_sec"))
    last_sec = clamp_to_clock_range(col("end_sec") - 1)
    labelled_incidents = incidents.filter(col("cause").isin(CAUSES))
    incident_slots = labelled_incidents.withColumn(
        "slot",
        explode(
            sequence_or_null(
                floor_to_multiple(first_sec, _SLOT_SEC), last_sec, _SLOT_SEC
            )
        ),
    )
    features = {"slots": count("*"), "mem_pct_climb": regr_slope("mem_pct", "slot")}
    features |= {f"{metric}_mean": avg(metric) for metric in METRICS}
    features |= {f"{metric}_median": median(metric) for metric in METRICS}
    features_df = (
        incident_slots.join(deviations, ["server_id", "slot"], "left")
        .groupBy(
            "incident_id", "cause", _is_held_out(col("start_sec")).alias("held_out")
        )
        .agg(*(feature.alias(name) for name, feature in features.items()))
    )
    cause_index = array_position(lit(CAUSES), col("cause")) - 1
    classifier = RandomForestClassifier(numTrees=40, maxDepth=6, seed=RANDOM_SEED)
    predictions = predict_held_out(
        materialize(features_df),
        list(features),
        cause_index,
        classifier,
        untrained=CAUSES.index("flood"),
    )
    predicted_cause = get(lit(CAUSES), col("prediction").cast("int"))
    return predictions.select(
        "incident_id", "cause", predicted_cause.alias("predicted_cause")
    )


def incident_cause_classifier(spark: SparkSession, archive: str) -> DataFrame:
    """Return the reported cause of each held-out incident and the cause predicted from the server's metrics."""
    return classify_causes(read_samples(spark, archive), read_incidents(spark, archive))
