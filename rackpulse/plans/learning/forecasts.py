"""Short-term forecasts. Features use only each server's history; the last quarter of the day is held out."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    pmod,
    regr_slope,
    timestamp_seconds,
)

from rackpulse.functions.clock import MINUTE, bucket_index
from rackpulse.model import CPU, DEFAULT_LIMITS, MEM, Limits
from rackpulse.plans.learning.training import (
    build_random_forest,
    hold_out_last_minutes,
    predict_held_out,
)
from rackpulse.sources.archive import read_valid_percentages


def _minute_range_window(start: int, end: int) -> WindowSpec:
    return Window.partitionBy("server_id").orderBy("minute").rangeBetween(start, end)


def _minute_start() -> Column:
    return timestamp_seconds(col("minute") * MINUTE).alias("minute_start")


def summarise_minutes(readings: DataFrame, metric: str) -> DataFrame:
    """Aggregate readings per server and `minute` into `mean`, `peak` and `closing` (a recency-weighted mean)."""
    recency_weight = exp((pmod("sec", lit(MINUTE)) - MINUTE) / 6)
    return readings.groupBy(
        "server_id", bucket_index(col("sec"), MINUTE).alias("minute")
    ).agg(
        avg(metric).alias("mean"),
        F.max(metric).alias("peak"),
        (F.sum(recency_weight * col(metric)) / F.sum(recency_weight)).alias("closing"),
    )


def forecast_cpu(cpu: DataFrame) -> DataFrame:
    """Return actual and forecast mean CPU per held-out minute. The model predicts the change from the previous minute."""

    def lag_by_minutes(minutes: int, col_name: str) -> Column:
        return F.max(col_name).over(_minute_range_window(-minutes, -minutes))

    prev_mean = lag_by_minutes(1, "mean")
    prev_closing = lag_by_minutes(1, "closing")
    rolling_mean = avg("mean").over(_minute_range_window(-20, -1))
    features = {
        "previous_cpu": prev_mean,
        "closing_drift": prev_closing - prev_mean,
        "excess": prev_mean - rolling_mean,
        "closing_excess": prev_closing - rolling_mean,
        "above_recent_low": prev_mean
        - F.min("mean").over(_minute_range_window(-5, -1)),
        "last_change": prev_mean - lag_by_minutes(2, "mean"),
        "earlier_excess": lag_by_minutes(2, "mean") - rolling_mean,
    }
    minute_features = hold_out_last_minutes(
        summarise_minutes(cpu, "cpu_pct").withColumns(features)
    )
    examples = minute_features.dropna(subset="previous_cpu")
    target_delta = col("mean") - col("previous_cpu")
    predictions = predict_held_out(
        examples, list(features), target_delta, build_random_forest(), untrained=0
    )
    forecast = least(
        greatest(col("previous_cpu") + col("prediction"), lit(0.0)), lit(100.0)
    )
    return predictions.select(
        "server_id",
        _minute_start(),
        col("mean").alias("actual_cpu"),
        "previous_cpu",
        forecast.alias("forecast_cpu"),
    )


def cpu_next_minute_forecast(spark: SparkSession, archive: str) -> DataFrame:
    """Forecast each server's CPU load one minute ahead and return it with the previous and actual values."""
    return forecast_cpu(read_valid_percentages(spark, archive, CPU))


def predict_memory_saturation(
    mem: DataFrame, limits: Limits = DEFAULT_LIMITS, horizon_minutes: int = 3
) -> DataFrame:
    """Label and score held-out minutes at or below the memory limit for a breach within `horizon_minutes`."""
    closing = col("closing")
    is_over_limit = F.round("peak", 2) > limits.mem_pct
    slope = regr_slope("mean", "minute").over(_minute_range_window(-2, 0))
    features = {
        "closing_drift": closing - col("mean"),
        "last_change": col("mean") - F.max("mean").over(_minute_range_window(-1, -1)),
        "climb": slope,
        "projected": closing + horizon_minutes * coalesce(slope, lit(0.0)),
        "above_recent_low": closing - F.min("mean").over(_minute_range_window(-10, 0)),
        "share_high_so_far": avg(is_over_limit.cast("int")).over(
            _minute_range_window(Window.unboundedPreceding, 0)
        ),
    }
    will_exceed_limit = F.max(is_over_limit).over(
        _minute_range_window(1, horizon_minutes)
    )
    minute_features = hold_out_last_minutes(
        summarise_minutes(mem, "mem_pct").withColumns(
            {**features, "label": will_exceed_limit}
        )
    )
    examples = minute_features.filter(~is_over_limit & col("label").isNotNull())
    feature_cols = ["peak", "closing", *features]
    predictions = predict_held_out(
        examples, feature_cols, col("label"), build_random_forest(), untrained=0.5
    )
    return predictions.select(
        "server_id", _minute_start(), "label", col("prediction").alias("score")
    )


def memory_saturation_warning(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the probability that a server currently within the memory limit exceeds it in the next three minutes."""
    return predict_memory_saturation(read_valid_percentages(spark, archive, MEM))
