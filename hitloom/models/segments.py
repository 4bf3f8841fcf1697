"""Cluster visitors by the volume and breadth of their app usage."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.clock import SITE_ZONE, Zone, arrival_millis
from hitloom.functions.text import all_non_empty
from hitloom.operators.events import is_click, is_view
from hitloom.workspace import materialize

_USAGE_COLUMNS = ("views", "click_count", "distinct_urls", "active_days")


def compute_visitor_usage(events: DataFrame, zone: Zone = SITE_ZONE) -> DataFrame:
    """Count views, clicks, distinct URLs and active days per visitor, deduplicating replayed events."""
    viewed_url = F.when(is_view() & all_non_empty("url"), F.col("url"))
    return (
        events.filter(all_non_empty("uid"))
        .select(
            "uid",
            "msg_id",
            "evt",
            viewed_url.alias("page"),
            zone.day(arrival_millis()).alias("day"),
        )
        .distinct()
        .groupBy("uid")
        .agg(
            F.count_if(is_view()).alias("views"),
            F.count_if(is_click()).alias("click_count"),
            F.count_distinct("page").alias("distinct_urls"),
            F.count_distinct("day").alias("active_days"),
        )
    )


def segment_visitors(
    events: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each visitor's usage metrics and k-means ``segment``, numbered from lowest to highest usage.

    Features are log-scaled. Many visitors have identical metrics, so the model is fitted on the
    distinct feature vectors, weighted by visitor count.
    """
    usage = materialize(compute_visitor_usage(events), "usage")
    features = [F.log1p(name) for name in _USAGE_COLUMNS]
    weighted = materialize(
        usage.groupBy(*_USAGE_COLUMNS).count().sortWithinPartitions(*_USAGE_COLUMNS),
        "usage-points",
    )
    centroids = _fit_centroids(
        weighted.select(array_to_vector(F.array(*features)).alias("features"), "count"),
        num_segments,
        seed,
    )
    distances = F.array(
        *[
            sum(
                (feature - float(coord)) ** 2
                for feature, coord in zip(features, centroid)
            )
            for centroid in centroids
        ]
    ).cast("array<double>")
    return usage.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _fit_centroids(points: DataFrame, num_segments: int, seed: int) -> list[np.ndarray]:
    """Fit k-means and return the centroids by ascending usage. With too few points, each is its own centroid."""
    centroids = [row.features.toArray() for row in points.take(num_segments + 1)]
    if len(centroids) > num_segments:
        kmeans = KMeans(
            k=num_segments,
            weightCol="count",
            initMode="random",
            seed=seed,
            maxIter=50,
            tol=1e-2,
        )
        centroids = kmeans.fit(points).clusterCenters()
    return sorted(centroids, key=sum)
