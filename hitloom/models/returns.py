"""Predict which known visitors will return. Uses arrival time, which is unaffected by client clock errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.clock import DAY, HOUR, arrival_millis
from hitloom.functions.text import all_non_empty
from hitloom.models.scoring import ModelResult, fit_logistic_regression, compute_roc_auc
from hitloom.workspace import materialize

_FEATURE_COLUMNS = ("volume", "frequency", "recent_frequency", "absence", "tenure")


def predict_returns(
    events: DataFrame, cutoff_ms: int, horizon_days: int = 3
) -> ModelResult:
    """Predict a ``return_score`` over the next ``horizon_days`` for every visitor seen before ``cutoff_ms``.

    The model is trained on a snapshot taken ``horizon_days`` earlier, whose labels are known by the
    cutoff. Events after the cutoff are used only for evaluation.
    """
    daily_activity = (
        events.filter(
            all_non_empty("uid") & (arrival_millis() < cutoff_ms + horizon_days * DAY)
        )
        .select("uid", "msg_id", (arrival_millis() - cutoff_ms).alias("since_cut"))
        .distinct()
        .groupBy("uid", F.floor(F.col("since_cut") / DAY).alias("day"))
        .agg(F.count("*").alias("events"), F.max("since_cut").alias("last"))
    )
    snapshots = materialize(
        _build_visitor_features(daily_activity, [-horizon_days, 0], horizon_days),
        "histories",
    )
    score = fit_logistic_regression(
        snapshots.filter(F.col("as_of") < 0), _FEATURE_COLUMNS, "returned"
    )
    scored = snapshots.filter(F.col("as_of") == 0).select(
        "uid", "past_events", "returned", score.alias("return_score")
    )
    return ModelResult(scored, compute_roc_auc(scored, "return_score", "returned"))


def _build_visitor_features(
    daily_activity: DataFrame, as_of_days: list[int], horizon_days: int
) -> DataFrame:
    """Build each visitor's point-in-time features and ``returned`` label for the start of each of ``as_of_days``."""
    age_days = F.col("as_of") - F.col("day")
    is_past = age_days > 0
    return (
        daily_activity.withColumn(
            "as_of", F.explode(F.lit(as_of_days).cast("array<bigint>"))
        )
        .filter(age_days > -horizon_days)
        .groupBy("uid", "as_of")
        .agg(
            F.sum(F.when(is_past, F.col("events"))).alias("past_events"),
            F.bool_or(~is_past).alias("returned"),
            F.log1p(F.count_if(is_past)).alias("frequency"),
            F.count_if(age_days.between(1, horizon_days)).alias("recent_frequency"),
            F.log1p(
                F.min(F.when(is_past, F.col("as_of") * DAY - F.col("last"))) / HOUR
            ).alias("absence"),
            F.log1p(F.max(F.when(is_past, age_days))).alias("tenure"),
        )
        .filter(F.col("past_events").isNotNull())
        .withColumn("volume", F.log("past_events"))
    )
