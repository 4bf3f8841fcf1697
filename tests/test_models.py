"""Tests that models beat their baselines on held-out data, avoid data leakage, and handle unusual or missing rows."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitloom import workspace
from hitloom.functions.clock import DAY, MINUTE, SITE_ZONE, arrival_millis
from hitloom.models import (
    anomalies,
    forecast,
    next_page,
    queries,
    recommendations,
    returns,
    robots,
    scoring,
    segments,
)
from hitloom.plans import navigation, traffic
from hitloom.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.samples import NOON, event, make_dataframe, message

TRAINING_CUTOFF_MS = SITE_ZONE.millis(queries.TRAINING_CUT)
MODELS = [
    queries.robot_classifier,
    queries.page_view_forecast,
    queries.visitor_return_model,
    queries.visitor_segments,
    queries.next_page_model,
    queries.page_recommendations,
    queries.traffic_anomaly_model,
]


@pytest.fixture
def large(spark, data_root):
    """Return a loader for tables large enough to measure model accuracy."""
    return lambda name: read_table(spark, str(data_root / "sf0.1"), name)


@pytest.fixture
def events(spark, data_dir):
    return read_table(spark, data_dir, "tracked_events")


def past(events, cutoff_ms=TRAINING_CUTOFF_MS):
    return events.where(arrival_millis() < cutoff_ms)


@pytest.mark.parametrize("model", MODELS)
def test_empty_tables_return_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


def test_roc_auc_counts_ties_as_half(spark):
    scored_df = spark.createDataFrame(
        [(0.9, True), (0.5, True), (0.5, False), (0.1, False)],
        "score double, label boolean",
    )
    assert collect_rows(scoring.compute_roc_auc(scored_df, "score", "label")) == [
        (2, 2, 0.875)
    ]


def test_robot_classifier_meets_auc_threshold(large):
    metrics = robots.score_robots(
        large("access_records"), large("robot_labels")
    ).metrics.first()
    assert min(metrics.positives, metrics.negatives) >= 50
    assert metrics.area_under_roc >= 0.9


def test_held_out_labels_do_not_affect_robot_scores(spark, data_dir):
    records = read_table(spark, data_dir, "access_records")
    labels = read_table(spark, data_dir, "robot_labels")
    flipped_labels = labels.withColumn(
        "is_robot", F.col("is_robot") != F.col("held_out")
    )
    scores = collect_rows(robots.score_robots(records, labels).result)
    assert_same_rows(
        collect_rows(robots.score_robots(records, flipped_labels).result), scores
    )
    assert all(0 <= score <= 1 for *_, score in scores)


def test_single_class_labels_give_every_client_the_same_score(spark):
    duplicate = message(remote_addr="192.0.2.1")
    records = make_dataframe(
        spark,
        "access_records",
        [duplicate, duplicate, message(http_x_forwarded_for="a, b"), message()],
    )
    labels = make_dataframe(
        spark,
        "robot_labels",
        [{"client_addr": "a", "is_robot": True, "held_out": False}],
    )
    assert collect_rows(robots.score_robots(records, labels).result) == [
        ("192.0.2.1", 1, None, 0.5),
        ("a", 1, False, 0.5),
    ]


def test_return_model_meets_auc_threshold(large):
    assert (
        returns.predict_returns(large("tracked_events"), TRAINING_CUTOFF_MS)
        .metrics.first()
        .area_under_roc
        >= 0.75
    )


def test_return_scores_ignore_future_data(events):
    result_df = returns.predict_returns(events, TRAINING_CUTOFF_MS).result
    history_only_df = returns.predict_returns(past(events), TRAINING_CUTOFF_MS).result
    assert_same_rows(
        collect_rows(history_only_df, "uid", "return_score"),
        collect_rows(result_df, "uid", "return_score"),
    )
    past_msg_ids = defaultdict(set)
    returned_uids = set()
    for uid, msg_id, arrival_ms in (
        events.where("uid <> ''").select("uid", "msg_id", arrival_millis()).collect()
    ):
        if arrival_ms < TRAINING_CUTOFF_MS:
            past_msg_ids[uid].add(msg_id)
        elif arrival_ms < TRAINING_CUTOFF_MS + 3 * DAY:
            returned_uids.add(uid)
    expected = [
        (uid, len(ids), uid in returned_uids) for uid, ids in past_msg_ids.items()
    ]
    assert_same_rows(
        collect_rows(result_df, "uid", "past_events", "returned"), expected
    )


def test_forecast_beats_uniform_baseline(large):
    metrics = forecast.forecast_views(
        large("tracked_events"), queries.FORECAST_DAY
    ).metrics.first()
    assert metrics.absolute_error <= 0.8 * metrics.baseline_error


def test_forecast_ignores_future_data_and_covers_every_hour(events):
    day = queries.FORECAST_DAY
    history_df = past(events, SITE_ZONE.millis(day))
    predictions = collect_rows(
        forecast.forecast_views(events, day).result.drop("actual")
    )
    assert_same_rows(
        collect_rows(forecast.forecast_views(history_df, day).result.drop("actual")),
        predictions,
    )
    apps = set(collect_rows(history_df.where("evt = 'pv' AND app <> ''"), "app"))
    assert sorted(row[:2] for row in predictions) == sorted(
        (app, hour) for (app,) in apps for hour in range(24)
    )
    assert all(views >= 0 for *_, views in predictions)


def test_forecast_includes_apps_with_only_old_views_and_excludes_new_apps(spark):
    events = make_dataframe(
        spark,
        "tracked_events",
        [event(-30 * DAY), event(0), event(1), event(DAY), event(0, app="new")],
    )
    predictions = collect_rows(forecast.forecast_views(events, "2024-03-01").result)
    expected = 0.95**29 / sum(0.95**age for age in range(30))
    assert_same_rows(
        predictions,
        [
            ("shop", hour, *((2, expected) if hour == 12 else (0, 0.0)))
            for hour in range(24)
        ],
    )


def test_forecast_does_not_clip_traffic_spikes(spark):
    views = [event(-days * DAY) for days in (2, 3, 4)] + [event(-DAY)] * 500
    predictions = forecast.forecast_views(
        make_dataframe(spark, "tracked_events", views), "2024-03-01"
    ).result
    weights = [0.95**age for age in range(4)]
    assert predictions.where("hour_of_day = 12").first().forecast == pytest.approx(
        np.average([500, 1, 1, 1], 0, weights)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_converged(spark, data_root, scale):
    segments_pdf = queries.visitor_segments(spark, str(data_root / scale)).toPandas()
    points = np.log1p(segments_pdf.iloc[:, 1:5].to_numpy())
    labels = segments_pdf["segment"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (
        distances[np.arange(len(labels)), labels].sum()
        <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_fewer_points_than_segments(spark):
    view = event(0)
    rows = [
        view,
        view,
        event(DAY, url=""),
        event(1, "cli", url="x"),
        event(0, None, uid="bo"),
        event(0, "", uid="cy"),
    ]
    actual = collect_rows(
        segments.segment_visitors(make_dataframe(spark, "tracked_events", rows))
    )
    assert actual == [
        ("ann", 2, 1, 1, 2, 1),
        ("bo", 0, 0, 0, 1, 0),
        ("cy", 0, 0, 0, 1, 0),
    ]


def test_next_page_model_beats_popularity_baseline(large):
    metrics = next_page.predict_next_pages(
        large("tracked_events"), TRAINING_CUTOFF_MS
    ).metrics.first()
    assert metrics.test_moves >= 5_000
    assert metrics.hits >= 1.2 * metrics.baseline_hits


def test_next_page_model_ignores_future_data_and_covers_every_source_page(events):
    predictions = collect_rows(
        next_page.predict_next_pages(events, TRAINING_CUTOFF_MS).result
    )
    assert predictions == collect_rows(
        next_page.predict_next_pages(past(events), TRAINING_CUTOFF_MS).result
    )
    transitions = navigation.transitions(past(events))
    assert_same_rows(
        [row[:3] for row in predictions],
        collect_rows(transitions.groupBy("app", "from_url").sum("moves")),
    )
    targets = set(collect_rows(transitions, "app", "to_url"))
    for app, _, _, urls in predictions:
        assert 1 <= len(urls) == len(set(urls)) <= 3
        assert all((app, url) in targets for url in urls)


def test_recommendations_are_comparable_to_popularity_baseline(large):
    metrics = recommendations.recommend_pages(
        large("tracked_events"), TRAINING_CUTOFF_MS
    ).metrics.first()
    assert metrics.baseline_hits >= 1_000
    assert metrics.hits >= 0.95 * metrics.baseline_hits


def test_recommendations_are_unseen_complete_and_ignore_future_data(events):
    actual = collect_rows(
        recommendations.recommend_pages(events, TRAINING_CUTOFF_MS).result
    )
    assert actual == collect_rows(
        recommendations.recommend_pages(past(events), TRAINING_CUTOFF_MS).result
    )
    seen, pages = defaultdict(set), defaultdict(set)
    for app, uid, url in collect_rows(
        past(events).where("evt = 'pv'"), "app", "uid", "url"
    ):
        if app and uid and url:
            seen[app, uid].add(url)
            pages[app].add(url)
    assert_same_rows(
        [row[:3] for row in actual],
        [(*visitor, len(urls)) for visitor, urls in seen.items()],
    )
    for app, uid, _, urls in actual:
        unseen = pages[app] - seen[app, uid]
        assert set(urls) <= unseen
        assert len(urls) == len(set(urls)) == min(10, len(unseen))


def test_next_page_of_similar_visitors_outranks_more_popular_page(spark):
    similar_visitor_views = [
        event(ts, url=url, uid=uid)
        for uid in "abc"
        for ts, url in enumerate(["tent", "stove"])
    ]
    events = make_dataframe(
        spark,
        "tracked_events",
        [
            *similar_visitor_views,
            *[event(0, uid=uid) for uid in "defg"],
            event(0, url="tent"),
        ],
    )
    actual = dict(
        collect_rows(
            recommendations.recommend_pages(events, TRAINING_CUTOFF_MS).result,
            "uid",
            "urls",
        )
    )
    assert (actual["ann"], actual["d"]) == (["stove", "home"], ["tent", "stove"])


def test_recommendations_match_brute_force_and_beat_popularity_when_preferences_differ(
    spark,
):
    rng = random.Random(1)
    preferences = {
        str(uid): rng.sample([f"{uid % 12}-{page}" for page in range(6)], 4)
        for uid in range(300)
    }
    paths = {uid: ["home", *pages[:3]] for uid, pages in preferences.items()}
    train_views = [
        event(ts, url=url, uid=uid)
        for uid, path in paths.items()
        for ts, url in enumerate(path)
    ]
    test_views = [
        event(TRAINING_CUTOFF_MS - NOON, url=pages[3], uid=uid)
        for uid, pages in preferences.items()
    ]
    model = recommendations.recommend_pages(
        make_dataframe(spark, "tracked_events", train_views + test_views),
        TRAINING_CUTOFF_MS,
        size=3,
    )

    visitors = Counter(url for path in paths.values() for url in path)
    transitions = Counter(
        transition for path in paths.values() for transition in pairwise(path)
    )

    def get_top_pages(path):
        scores = {
            url: n * (1 + max(transitions[seen, url] / visitors[seen] for seen in path))
            for url, n in visitors.items()
        }
        return sorted(
            set(visitors) - set(path),
            key=lambda url: (-scores[url], -visitors[url], url),
        )[:3]

    assert dict(collect_rows(model.result, "uid", "urls")) == {
        uid: get_top_pages(path) for uid, path in paths.items()
    }
    metrics = model.metrics.first()
    assert metrics.hits > 4 * metrics.baseline_hits


def make_views_from_paths(spark, paths):
    views = [
        event(ts, url=url, uid=uid)
        for uid, path in paths.items()
        for ts, url in enumerate(path)
    ]
    return make_dataframe(spark, "tracked_events", views)


def test_candidates_that_cannot_reach_top_k_are_not_materialized(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda spark: str(tmp_path))
    rng = random.Random(1)
    hubs = [f"hub-{page}" for page in range(12)]
    paths = {str(uid): [*rng.sample(hubs, 6), f"rare-{uid}"] for uid in range(400)}
    views = make_views_from_paths(spark, paths)
    assert recommendations.recommend_pages(
        views, TRAINING_CUTOFF_MS, size=3
    ).result.count() == len(paths)
    assert (
        max(spark.read.parquet(str(table)).count() for table in tmp_path.iterdir())
        <= views.count()
    )


def test_recommendations_stay_exact_for_visitors_who_have_seen_most_pages(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "_RANKS_PER_SLICE", 16)
    rng = random.Random(2)
    pages = [f"page-{page}" for page in range(200)]
    paths = {str(uid): ["home", *rng.sample(pages, 3)] for uid in range(600)}
    paths |= {
        f"crawler-{count}": [*rng.sample(pages, count), "home"]
        for count in (60, 130, 185, 195, 200)
    }
    visitors = Counter(url for path in paths.values() for url in path)
    transitions = Counter(
        transition for path in paths.values() for transition in pairwise(path)
    )

    def get_top_pages(path):
        scores = {
            url: n * (1 + max(transitions[seen, url] / visitors[seen] for seen in path))
            for url, n in visitors.items()
        }
        return sorted(
            set(visitors) - set(path),
            key=lambda url: (-scores[url], -visitors[url], url),
        )[:10]

    actual = recommendations.recommend_pages(
        make_views_from_paths(spark, paths), TRAINING_CUTOFF_MS
    ).result
    assert dict(collect_rows(actual, "uid", "urls")) == {
        uid: get_top_pages(path) for uid, path in paths.items()
    }


def test_outage_minutes_score_above_normal_minutes(large):
    records = large("access_records")
    outages = collect_rows(
        traffic.outages(records).select(
            SITE_ZONE.wall_clock("start_ms"), SITE_ZONE.wall_clock("end_ms")
        )
    )
    scored_pdf = anomalies.score_minutes(
        anomalies.compute_minute_signals(records)
    ).toPandas()
    in_outage = scored_pdf["minute_start"].map(
        lambda minute: any(start <= minute < end for start, end in outages)
    )
    assert scored_pdf["anomaly_score"].rank(pct=True)[in_outage].mean() >= 0.9


def scored_week(spark, volume_fn):
    """Return per-minute anomaly scores for a synthetic week with ``volume_fn(minute)`` requests in each minute."""
    volumes_df = spark.createDataFrame(
        [(NOON + minute * MINUTE, volume_fn(minute)) for minute in range(7 * 1440)],
        "time_local bigint, requests int",
    )
    records = volumes_df.select(
        "time_local",
        F.explode(F.array_repeat(F.lit("GET /"), "requests")).alias("request"),
    )
    extra_cols = {
        "status": F.lit("200"),
        "body_bytes_sent": F.lit("-"),
        "received_at": F.timestamp_millis("time_local"),
    }
    return anomalies.score_minutes(
        anomalies.compute_minute_signals(records.withColumns(extra_cols))
    )


def test_anomaly_detection_accounts_for_time_of_day(spark):
    outliers = {3 * 1440 + 100: 0, 4 * 1440 + 900: 30}
    scored_df = scored_week(
        spark, lambda minute: outliers.get(minute, 30 if minute % 1440 < 720 else 1)
    )
    flagged_df = scored_df.where("is_unusual").select(
        F.col("minute_start").cast("string"), "requests", "leading_signal"
    )
    assert collect_rows(flagged_df) == [
        ("2024-03-04 13:40:00", 0, "requests"),
        ("2024-03-06 03:00:00", 30, "requests"),
    ]


def test_flags_every_minute_of_25_hour_outage_without_false_positives(spark):
    volumes = np.random.default_rng(0).poisson(30, 7 * 1440).tolist()
    scored_df = scored_week(
        spark, lambda minute: 0 if 3_000 <= minute < 4_500 else volumes[minute]
    )
    assert collect_rows(scored_df.where("is_unusual"), "requests") == [(0,)] * 1_500


def test_invalid_timestamps_fall_back_to_arrival_time(spark):
    timestamps = [NOON - MINUTE, None, 0, NOON + 900 * DAY, -(2**63)]
    signals = anomalies.compute_minute_signals(
        make_dataframe(
            spark, "access_records", [message(time_local=ms) for ms in timestamps]
        )
    )
    assert collect_rows(signals, "minute_ms", "requests", "stray_clocks") == [
        (NOON - MINUTE, 1, 0),
        (NOON, 4, 4),
    ]


def test_held_out_incidents_rank_above_normal_minutes(large):
    scored_df = anomalies.score_minutes(
        anomalies.compute_minute_signals(large("access_records"))
    )
    assert (
        anomalies.evaluate_anomaly_scores(scored_df, large("incident_labels"))
        .first()
        .area_under_roc
        >= 0.8
    )
