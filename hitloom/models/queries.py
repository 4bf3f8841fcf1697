"""Entry points that run each model on the tables in a data directory, log any metrics and return the result."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hitloom.functions.clock import SITE_ZONE
from hitloom.models.anomalies import compute_minute_signals, score_minutes
from hitloom.models.forecast import forecast_views
from hitloom.models.next_page import predict_next_pages
from hitloom.models.recommendations import recommend_pages
from hitloom.models.returns import predict_returns
from hitloom.models.robots import score_robots
from hitloom.models.scoring import ModelResult
from hitloom.models.segments import segment_visitors
from hitloom.sources.tables import read_table

TRAINING_CUT = "2024-03-04 00:00"
FORECAST_DAY = "2024-03-06"

_log = logging.getLogger(__name__)


def robot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each client's probability of being a robot."""
    records = read_table(spark, data_dir, "access_records")
    labels = read_table(spark, data_dir, "robot_labels")
    return _log_metrics_and_get_result(
        "robot classifier", score_robots(records, labels)
    )


def page_view_forecast(
    spark: SparkSession, data_dir: str, target_day: str = FORECAST_DAY
) -> DataFrame:
    """Forecast each app's hourly page views on the target day from the preceding days."""
    return _log_metrics_and_get_result(
        "page-view forecast",
        forecast_views(read_table(spark, data_dir, "tracked_events"), target_day),
    )


def visitor_return_model(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUT
) -> DataFrame:
    """Predict each known visitor's probability of returning in the three days after the cutoff."""
    events = read_table(spark, data_dir, "tracked_events")
    return _log_metrics_and_get_result(
        "return model", predict_returns(events, SITE_ZONE.millis(cutoff))
    )


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's usage and assign them to one of four segments."""
    return segment_visitors(read_table(spark, data_dir, "tracked_events"))


def next_page_model(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUT
) -> DataFrame:
    """Predict the three most likely next pages for each page, training on events before the cutoff."""
    events = read_table(spark, data_dir, "tracked_events")
    return _log_metrics_and_get_result(
        "next-page model", predict_next_pages(events, SITE_ZONE.millis(cutoff))
    )


def page_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUT
) -> DataFrame:
    """Recommend ten unseen pages to each visitor, training on events before the cutoff."""
    events = read_table(spark, data_dir, "tracked_events")
    return _log_metrics_and_get_result(
        "recommendations", recommend_pages(events, SITE_ZONE.millis(cutoff))
    )


def traffic_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each minute's traffic is for its time of day."""
    return score_minutes(
        compute_minute_signals(read_table(spark, data_dir, "access_records"))
    )


def _log_metrics_and_get_result(name: str, model: ModelResult) -> DataFrame:
    _log.info("%s: %s", name, model.metrics.first().asDict())
    return model.result
