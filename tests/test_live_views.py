"""Tests that live views are independent of micro-batch boundaries and evict expired state."""

from itertools import pairwise

import pytest

from hitloom.functions.clock import DAY, HOUR, MINUTE, SECOND
from hitloom.operators.parsing import parse_event_messages
from hitloom.specification import load_sql_statements
from hitloom.streaming import dashboards, engagement, visitors
from tests.compare import assert_matches_sql, collect_rows
from tests.samples import (
    LINE,
    NOON,
    FileStreamFixture,
    event,
    delete_last_commit,
    message,
)

pytestmark = pytest.mark.usefixtures("few_state_stores")

VIEWS = {
    "stream_clicks_per_minute": (dashboards.ClickCounts, "event_messages"),
    "stream_sliding_visitors": (dashboards.RecentVisitors, "tracked_events"),
    "stream_top_pages": (dashboards.TopPages, "tracked_events"),
    "stream_error_alerts": (dashboards.ErrorAlerts, "access_lines"),
    "stream_event_dedup": (visitors.DeduplicatedEvents, "tracked_events"),
    "stream_sessions": (visitors.ClosedSessions, "tracked_events"),
    "stream_view_click_through": (engagement.EngagedViews, "tracked_events"),
    "stream_visitor_profiles": (visitors.VisitorProfiles, "tracked_events"),
}


class ViewRunner:
    """Run a live view, restarting its query from the checkpoint for each input batch."""

    def __init__(self, spark, base_dir, view_type, table="tracked_events"):
        self.view = view_type(spark, str(base_dir / "output"))
        self._inbox = FileStreamFixture(spark, base_dir, table)
        self._checkpoint = str(base_dir / "checkpoint")

    def deliver(self, *rows):
        self.query = self.view.start(self._inbox.deliver(rows), self._checkpoint)
        self.query.awaitTermination()
        return self.view.read()


@pytest.mark.parametrize("name", VIEWS)
def test_view_matches_sql_across_restarts_and_crashes(
    spark, tmp_path, checkpoint, awkward_dir, name
):
    view_type, table = VIEWS[name]
    for stream in FileStreamFixture(spark, tmp_path, table).replay(awkward_dir, 4):
        view = view_type(spark, str(tmp_path / "output"))
        view.start(
            parse_event_messages(stream) if table == "event_messages" else stream,
            checkpoint,
        ).awaitTermination()
        delete_last_commit(checkpoint)
    assert not view.read().isEmpty()
    assert_matches_sql(
        view.read(), load_sql_statements("hitloom.streaming")[name], awkward_dir
    )


def test_views_match_sql_across_micro_batches_in_single_run(
    spark, tmp_path_factory, awkward_dir
):
    active_views = {}
    for name, (view_type, table) in VIEWS.items():
        base_dir = tmp_path_factory.mktemp(name)
        *_, stream = FileStreamFixture(
            spark, base_dir, table, files_per_batch=1
        ).replay(awkward_dir, 6)
        view = view_type(spark, str(base_dir / "output"))
        input_df = parse_event_messages(stream) if table == "event_messages" else stream
        active_views[name] = view, view.start(input_df, str(base_dir / "checkpoint"))
    for name, (view, query) in active_views.items():
        query.awaitTermination()
        assert_matches_sql(
            view.read(), load_sql_statements("hitloom.streaming")[name], awkward_dir
        )


def test_deduplicates_at_max_delay_and_evicts_expired_state(spark, tmp_path):
    runner = ViewRunner(spark, tmp_path, visitors.DeduplicatedEvents)
    runner.deliver(event(0), event(2 * HOUR, arrival=HOUR))
    runner.deliver(event(HOUR))
    assert (
        runner.deliver(
            event(0, arrival=HOUR), event(0, url="other", arrival=HOUR)
        ).count()
        == 4
    )
    runner.deliver(event(DAY))
    assert runner.deliver(event(DAY)).count() == 5
    assert runner.query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_late_event_merges_sessions_and_result_is_emitted_after_three_hours(
    spark, tmp_path
):
    runner = ViewRunner(spark, tmp_path, visitors.ClosedSessions)
    runner.deliver(event(0), event(40 * MINUTE), event(70 * MINUTE))
    emit_time = 40 * MINUTE + 3 * HOUR
    assert runner.deliver(
        event(20 * MINUTE, arrival=75 * MINUTE), event(emit_time - 1, uid="bo")
    ).isEmpty()
    assert collect_rows(runner.deliver(event(emit_time, uid="bo"))) == [
        ("shop", "ann", NOON, NOON + 40 * MINUTE, 3, 3)
    ]


def test_views_and_clicks_match_in_either_order_and_state_is_evicted(spark, tmp_path):
    runner = ViewRunner(spark, tmp_path, engagement.EngagedViews)
    early_view = event(SECOND)
    too_early_view = event(SECOND - 1)
    late_view = event(9 * MINUTE, arrival=HOUR)
    assert runner.deliver(
        early_view, too_early_view, event(10 * MINUTE, "cli")
    ).isEmpty()
    runner.deliver(event(MINUTE + SECOND, "cli", arrival=HOUR), late_view)
    output_df = runner.deliver(
        late_view, event(9 * MINUTE, "cli", arrival=HOUR), event(DAY)
    )
    assert sorted(collect_rows(output_df, "msg_id")) == [
        (early_view["msg_id"],),
        (late_view["msg_id"],),
    ]
    runner.deliver(event(DAY, uid="bo"))
    state = runner.query.lastProgress.stateOperators[0]
    assert (state.numRowsTotal, state.numRowsUpdated) == (2, 1)


def test_each_visitor_uses_two_state_rows_for_five_windows(spark, tmp_path):
    runner = ViewRunner(spark, tmp_path, dashboards.RecentVisitors)
    windows = runner.deliver(*[event(MINUTE, uid=str(uid)) for uid in range(50)])
    assert collect_rows(windows) == [
        ("shop", NOON + minutes * MINUTE, 50, 50) for minutes in range(2, 7)
    ]
    assert runner.query.lastProgress.stateOperators[0].numRowsTotal == 2 * (50 + 1)


def test_compaction_bounds_layer_count_without_rewriting_all_profiles(
    spark, tmp_path, monkeypatch
):
    source = FileStreamFixture(spark, tmp_path, "tracked_events", files_per_batch=1)
    for i in range(24):
        source.deliver(event(i, uid=str(uid)) for uid in range(30))
    events = visitors.DeduplicatedEvents(spark, str(tmp_path / "events"))
    profiles = visitors.VisitorProfiles(
        spark, str(tmp_path / "profiles"), max_layers=4, buckets=3
    )
    layer_snapshots = []
    original_store = profiles.store

    def store_and_record_layers(df, batch):
        original_store(df, batch)
        layer_snapshots.append(profiles.table.manifest().layers())

    monkeypatch.setattr(profiles, "store", store_and_record_layers)
    for query in [
        view.start(source.stream, f"{view.table.path}-checkpoint")
        for view in (events, profiles)
    ]:
        query.awaitTermination()

    assert events.read().count() == 24 * 30
    assert len(events.table.manifest().folders) <= events.max_layers
    assert collect_rows(profiles.read(), "views") == [(24,)] * 30
    assert (
        max(len(folders) for buckets in layer_snapshots for folders in buckets.values())
        == 4
    )
    base_layers = [
        {folders[0] for folders in buckets.values()} for buckets in layer_snapshots
    ]
    assert max(len(before - after) for before, after in pairwise(base_layers)) == 1


def test_page_reenters_top_pages_with_its_full_count(spark, tmp_path):
    runner = ViewRunner(spark, tmp_path, dashboards.TopPages)
    runner.deliver(*[event(0, url=url) for url in "abcdef"])
    top_pages = collect_rows(
        runner.deliver(event(1, url="f")), "position", "url", "views"
    )
    assert top_pages == [
        (1, "f", 2),
        (2, "a", 1),
        (3, "b", 1),
        (4, "c", 1),
        (5, "d", 1),
    ]


def test_alert_is_retracted_when_late_lines_lower_error_rate(spark, tmp_path):
    runner = ViewRunner(spark, tmp_path, dashboards.ErrorAlerts, "access_lines")
    log_time_ms = 1616654856000
    failures = [
        message(log_time_ms, log=LINE.replace(" 200 ", " 503 ")) for _ in range(2)
    ]
    assert collect_rows(runner.deliver(*failures), "requests", "errors") == [(2, 2)]
    assert collect_rows(
        runner.deliver(*[message(log_time_ms, log=LINE) for _ in range(18)]),
        "requests",
        "errors",
    ) == [(20, 2)]
    assert runner.deliver(message(log_time_ms, log=LINE)).isEmpty()
