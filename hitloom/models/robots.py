"""Classify clients as robots or humans by request behaviour, since robots can spoof browser user agents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions import http
from hitloom.functions.clock import HOUR, SITE_ZONE, Zone, is_millis
from hitloom.functions.text import placeholder_to_null
from hitloom.models.scoring import ModelResult, fit_logistic_regression, compute_roc_auc
from hitloom.workspace import materialize

_NIGHT_RANGE = (1 * HOUR, 7 * HOUR)


def build_client_features(records: DataFrame, zone: Zone = SITE_ZONE) -> DataFrame:
    """Build features per ``client``: its number of ``requests`` and the fraction matching each condition."""
    request = F.col("request")
    conditions = {
        "beacons": request.contains("evt="),
        "assets": http.path().rlike(r"\.(css|js|png|jpe?g|gif|svg|ico|woff2?)\z"),
        "head_requests": http.method() == "HEAD",
        "refused": http.status_class() == 4,
        "without_referer": placeholder_to_null("http_referer").isNull(),
        "without_agent": placeholder_to_null("http_user_agent").isNull(),
        "declared_robot": F.col("http_user_agent").rlike("(?i)bot|crawl|spider"),
        "names_platform": F.col("http_user_agent").contains("("),
        "at_night": zone.time_of_day(
            F.when(is_millis("time_local"), F.col("time_local"))
        ).between(*_NIGHT_RANGE),
    }
    flags = [
        F.when(condition, 1).otherwise(0).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        records.select("msg_id", http.client().alias("client"), *flags)
        .filter(F.col("client").isNotNull())
        .distinct()
        .groupBy("client")
        .agg(
            F.count("*").alias("requests"),
            *[F.avg(name).alias(name) for name in conditions]
        )
        .withColumn("volume", F.log("requests"))
    )


def score_robots(records: DataFrame, labels: DataFrame) -> ModelResult:
    """Predict a ``robot_score`` for every client, fitting on the training labels and evaluating on the held-out ones."""
    client_features = build_client_features(records)
    feature_cols = client_features.drop("client", "requests").columns
    labelled = client_features.join(
        labels.withColumnRenamed("client_addr", "client"), "client", "left"
    )
    clients = materialize(labelled, "clients")
    scored = clients.withColumn(
        "robot_score",
        fit_logistic_regression(
            clients.filter(~F.col("held_out")), feature_cols, "is_robot"
        ),
    )
    return ModelResult(
        scored.select("client", "requests", "held_out", "robot_score"),
        compute_roc_auc(scored.filter("held_out"), "robot_score", "is_robot"),
    )
