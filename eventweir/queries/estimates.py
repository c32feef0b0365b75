"""Estimates and predictions from the event history. Tests check bounds, not exact values."""

from pyspark.sql import DataFrame, SparkSession

from eventweir.models import churn, forecast, next_feature, outliers, purchase, segments
from eventweir.operators import sketches
from eventweir.plans import audiences
from eventweir.sources.scratch import new_scratch_path
from eventweir.sources.tables import event_history, feature_catalog


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per date and platform, then estimate active users from the sketches alone."""
    path = new_scratch_path(spark, "user-sketches")
    return audiences.approx_active_users(event_history(spark, data_dir), path)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per feature and platform, then estimate overlap from the sketches alone."""
    path = new_scratch_path(spark, "audience-sketches")
    return audiences.approx_audience_overlap(event_history(spark, data_dir), path)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and tail duration quantiles per feature and platform."""
    return sketches.approx_duration_quantiles(event_history(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: user and session ids that account for at least 0.1% of all events."""
    return sketches.approx_heavy_keys(event_history(spark, data_dir))


def predict_session_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the purchase probability for each session in the last two weeks."""
    return purchase.predict_session_purchase(event_history(spark, data_dir)).predictions


def predict_user_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recently active user is inactive in the last two weeks."""
    return churn.predict_user_churn(event_history(spark, data_dir)).predictions


def predict_next_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the feature for each `feature_use` event in the last two weeks."""
    return next_feature.predict_next_feature(event_history(spark, data_dir)).predictions


def forecast_hourly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly event counts per platform for the last week."""
    return forecast.forecast_hourly_events(event_history(spark, data_dir)).predictions


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the size and mean usage mix of five user segments and return each user's segment."""
    result = segments.segment_users(
        event_history(spark, data_dir), feature_catalog(spark, data_dir)
    )
    result.segments.write.parquet(new_scratch_path(spark, "segments"))
    return result.users


def detect_unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every session."""
    return outliers.detect_unusual_sessions(event_history(spark, data_dir))
