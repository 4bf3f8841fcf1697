"""Forecast each app's hourly page views, by arrival time, for capacity planning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions.clock import HOUR, SITE_ZONE, Zone, arrival_millis
from hitloom.functions.text import all_non_empty
from hitloom.models.scoring import ModelResult
from hitloom.operators.events import is_view
from hitloom.operators.ranking import with_group_total
from hitloom.workspace import materialize

_HOURS = 24
# An app's own daily seasonality outweighs the global seasonality once it has this many views.
_SEASONALITY_PRIOR_VIEWS = 5_000
# Exponential decay factor applied to a day's weight for each day of age.
_DAILY_DECAY = 0.95


def forecast_views(
    events: DataFrame, target_day: str, baseline_days: int = 13, zone: Zone = SITE_ZONE
) -> ModelResult:
    """Return the hourly ``forecast`` and ``actual`` views on ``target_day`` for every app seen before it.

    The forecast is the exponentially weighted average of the app's daily volume over its full history,
    distributed across hours by a blend of per-app and global seasonality. It is evaluated against a
    flat baseline: the mean hourly views over the last ``baseline_days``.
    """
    profiles = _build_hourly_profiles(events, zone.millis(target_day), baseline_days)
    app_window = Window.partitionBy("app")
    past_views = F.sum("past").over(app_window)
    pooled_forecast = F.try_divide("total", F.sum("total").over(app_window)) * F.sum(
        "typical"
    ).over(app_window)
    app_weight = past_views / (past_views + _SEASONALITY_PRIOR_VIEWS)
    forecasts = with_group_total(profiles, "typical", ["hour_of_day"]).withColumns(
        {
            "forecast": app_weight * F.col("typical")
            + (1 - app_weight) * F.coalesce(pooled_forecast, F.lit(0.0)),
            "baseline": F.sum("recent").over(app_window) / (baseline_days * _HOURS),
        }
    )
    metrics = forecasts.agg(
        F.sum("actual").alias("actual"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("absolute_error"),
        F.sum(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
    )
    return ModelResult(
        forecasts.select("app", "hour_of_day", "actual", "forecast"), metrics
    )


def _build_hourly_profiles(
    events: DataFrame, target_ms: int, baseline_days: int
) -> DataFrame:
    """Aggregate ``actual`` (target day), ``past``, ``recent`` and ``typical`` views per known app and hour of day."""
    hour_offset = F.floor((arrival_millis() - target_ms) / HOUR)
    age_days = -F.floor(hour_offset / _HOURS)
    hourly_views = (
        events.filter(is_view() & all_non_empty("app") & (hour_offset < _HOURS))
        .groupBy(
            "app", F.pmod(hour_offset, F.lit(_HOURS)).cast("int").alias("hour_of_day")
        )
        .agg(
            F.max(age_days).alias("oldest"),
            F.count_if(age_days == 0).alias("actual"),
            F.count_if(age_days > 0).alias("past"),
            F.count_if(age_days.between(1, baseline_days)).alias("recent"),
            F.sum(F.when(age_days > 0, F.pow(F.lit(_DAILY_DECAY), age_days - 1))).alias(
                "decayed"
            ),
        )
    )
    hourly_views = materialize(hourly_views, "hourly-views")
    decayed_days = (1 - F.pow(F.lit(_DAILY_DECAY), F.max("oldest"))) / (
        1 - _DAILY_DECAY
    )
    apps = (
        hourly_views.filter(F.col("oldest") > 0)
        .groupBy("app")
        .agg(decayed_days.alias("days"))
    )
    app_hours = apps.withColumn(
        "hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(_HOURS - 1)))
    )
    app_hours = app_hours.join(hourly_views, ["app", "hour_of_day"], "left").fillna(0)
    return app_hours.withColumn("typical", F.col("decayed") / F.col("days"))
