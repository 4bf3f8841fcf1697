"""Detect anomalies in per-minute server traffic against a time-of-day baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.functions import http
from hitloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SITE_ZONE,
    Zone,
    arrival_millis,
    floor_to,
)
from hitloom.models.scoring import compute_roc_auc
from hitloom.operators.ordered import with_lag_and_lead
from hitloom.workspace import materialize

_COUNT_COLUMNS = (
    "requests",
    "server_errors",
    "client_errors",
    "routes",
    "stray_clocks",
)
# The quantiles at -1, 0 and +1 standard deviations of a normal distribution.
_QUANTILES = (0.16, 0.5, 0.84)
# Standard deviation of the square root of a Poisson count, used as a floor even for mostly zero counts.
_MIN_SPREAD = 0.5
# Mean response size is noisy in small samples; at this many responses its deviation gets half weight.
_MIN_RESPONSES = 10


def compute_minute_signals(
    records: DataFrame, max_ahead: int = DAY, max_delay: int = 7 * DAY
) -> DataFrame:
    """Aggregate request volume, errors, distinct routes, invalid timestamps and mean response size per minute.

    No records are dropped. A record whose event time is missing, over ``max_ahead`` after its arrival or
    over ``max_delay`` before it is counted in ``stray_clocks`` and assigned to its arrival minute. Missing
    traffic is a signal too, so gaps of any length are filled with zero-count rows.
    """
    is_valid_time = F.col("time_local").between(
        arrival_millis() - max_delay, arrival_millis() + max_ahead
    )
    event_time = F.when(is_valid_time, F.col("time_local"))
    active_minutes = (
        records.withColumn(
            "busy_ms", floor_to(F.coalesce(event_time, arrival_millis()), MINUTE)
        )
        .groupBy("busy_ms")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(event_time.isNull()).alias("stray_clocks"),
            F.count_if(http.is_server_error()).alias("server_errors"),
            F.count_if(http.status_class() == 4).alias("client_errors"),
            F.count_distinct(http.route()).alias("routes"),
            F.avg(http.response_bytes()).alias("mean_bytes"),
        )
    )
    active_minutes = with_lag_and_lead(
        active_minutes.withColumn("slice", floor_to("busy_ms", DAY)),
        [],
        ["busy_ms"],
        F.col("busy_ms"),
    )
    start = F.col("busy_ms")
    end = F.coalesce(F.col("next") - MINUTE, start)
    is_active = F.col("minute_ms") == start
    return active_minutes.withColumn(
        "minute_ms", F.explode(F.sequence(start, end, F.lit(MINUTE)))
    ).select(
        "minute_ms",
        *[
            F.when(is_active, F.col(name)).otherwise(0).alias(name)
            for name in _COUNT_COLUMNS
        ],
        F.when(is_active, F.col("mean_bytes")).alias("mean_bytes"),
    )


def score_minutes(
    minutes: DataFrame, num_stddevs: float = 5.0, zone: Zone = SITE_ZONE
) -> DataFrame:
    """Give each row of ``compute_minute_signals`` an ``anomaly_score``, its most deviant signal and an anomaly flag.

    Each signal's median and standard deviation are estimated per hour of day from quantiles, which are
    robust to the anomalies themselves. The score is the L2 norm of the resulting z-scores. A minute
    ``is_unusual`` if its score is over ``num_stddevs`` robust standard deviations above the median score
    and exceeds the maximum expected by chance for that number of minutes. This keeps false positives
    rare in stable periods and flags long incidents in full.
    """
    minutes = materialize(minutes, "minutes")
    minutes = minutes.withColumn("hour", floor_to(zone.time_of_day("minute_ms"), HOUR))
    signals = {name: F.sqrt(name) for name in _COUNT_COLUMNS} | {
        "mean_bytes": F.log1p("mean_bytes")
    }
    baselines = minutes.groupBy("hour").agg(
        *[
            F.percentile_approx(signal, _QUANTILES).alias(f"usual_{name}")
            for name, signal in signals.items()
        ]
    )
    z_scores = {
        name: _deviation(signal, F.col(f"usual_{name}"))
        for name, signal in signals.items()
    }
    z_scores["mean_bytes"] *= F.col("requests") / (F.col("requests") + _MIN_RESPONSES)
    named_z_scores = [
        F.struct(z_score.alias("size"), F.lit(name).alias("name"))
        for name, z_score in z_scores.items()
    ]
    scored = minutes.join(baselines, "hour").select(
        zone.wall_clock("minute_ms").alias("minute_start"),
        *signals,
        F.sqrt(sum(z_score**2 for z_score in z_scores.values())).alias("anomaly_score"),
        F.greatest(*named_z_scores)["name"].alias("leading_signal"),
    )
    score_quantiles = F.percentile_approx("anomaly_score", _QUANTILES)
    # The maximum of n standard normal samples is about sqrt(2 log(n)).
    expected_max = F.sqrt(score_quantiles[1] ** 2 + 2 * F.log(F.count("*")))
    threshold = scored.agg(
        F.greatest(
            score_quantiles[1] + num_stddevs * _spread(score_quantiles), expected_max
        )
    ).scalar()
    return scored.withColumn("is_unusual", F.col("anomaly_score") > threshold)


def evaluate_anomaly_scores(
    scored: DataFrame, labels: DataFrame, zone: Zone = SITE_ZONE
) -> DataFrame:
    """Compute the ROC AUC of the anomaly scores against operators' held-out incident ``labels``."""
    held_out = labels.filter("held_out").select(
        zone.wall_clock("minute_ms").alias("minute_start"),
        (F.col("kind") != "normal").alias("is_incident"),
    )
    return compute_roc_auc(
        held_out.join(scored, "minute_start"), "anomaly_score", "is_incident"
    )


def _deviation(signal: Column, quantiles: Column) -> Column:
    return F.coalesce(F.abs(signal - quantiles[1]) / _spread(quantiles), F.lit(0.0))


def _spread(quantiles: Column) -> Column:
    """Estimate the standard deviation from the quantile nearer the median; a long incident skews only the other."""
    return F.greatest(
        F.least(quantiles[2] - quantiles[1], quantiles[1] - quantiles[0]),
        F.lit(_MIN_SPREAD),
    )
