"""Tests for the streaming jobs: JSON output, quarantine, watermarks and restarts. Malformed input is synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hitloom.functions.clock import DAY, HOUR, MINUTE, SECOND
from hitloom.jobs import ingest, takeover, upkeep
from hitloom.jobs.deployment import Deployment
from hitloom.plans.delivery import with_idle_shards
from hitloom.schemas import (
    ACCESS_DOCUMENT,
    EVENT,
    EVENT_DOCUMENT,
    LOGGED_EVENT_DOCUMENT,
    PAGE_VIEW_DOCUMENT,
)
from hitloom.sinks.folder import MessageFolder
from hitloom.sinks.indices import IndexStore
from hitloom.sinks.split import SplitSink
from hitloom.specification import load_sql_statements
from hitloom.streaming.page_views import LateViews
from hitloom.streaming.runner import committed_watermark
from tests.compare import assert_matches_sql, sort_rows, collect_rows
from tests.samples import (
    LINE,
    NOON,
    FileStreamFixture,
    as_payload,
    event,
    delete_last_commit,
    make_dataframe,
    message,
)

pytestmark = pytest.mark.usefixtures("few_state_stores")


@pytest.fixture
def sink(spark, tmp_path):
    return MessageFolder(spark, str(tmp_path / "output"))


def read_stored_json(sink, target):
    files = Path(sink.path, f"target={target}").glob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def minutes(counts_df):
    """Return sorted (minutes since noon, count) pairs."""
    return sorted(
        collect_rows(counts_df.select((F.col("ts") - NOON) / MINUTE, "count"))
    )


@pytest.mark.parametrize(
    ("name", "job", "table", "sink_type", "prefix", "schema"),
    [
        (
            "job_access_log_index",
            ingest.index_access_logs,
            "access_lines",
            MessageFolder,
            "access",
            ACCESS_DOCUMENT,
        ),
        (
            "job_event_index",
            ingest.index_events,
            "event_messages",
            IndexStore,
            "events",
            EVENT_DOCUMENT,
        ),
        (
            "job_log_to_events",
            ingest.publish_events,
            "access_lines",
            MessageFolder,
            "events",
            EVENT,
        ),
        (
            "job_parsed_log_to_events",
            ingest.index_logged_events,
            "parsed_log_messages",
            MessageFolder,
            "event",
            LOGGED_EVENT_DOCUMENT,
        ),
    ],
)
def test_jobs_write_exactly_once_across_restarts_and_crashes(
    spark,
    tmp_path,
    checkpoint,
    awkward_dir,
    name,
    job,
    table,
    sink_type,
    prefix,
    schema,
):
    sink = sink_type(spark, str(tmp_path / "output"))
    for stream in FileStreamFixture(spark, tmp_path, table).replay(awkward_dir, 3):
        job(stream, sink, checkpoint).awaitTermination()
        delete_last_commit(checkpoint)
    stored_df = (
        sink.read(prefix, schema)
        if job is ingest.publish_events
        else sink.documents(prefix, schema)
    )
    assert_matches_sql(
        stored_df, load_sql_statements("hitloom.jobs")[name], awkward_dir
    )


def test_unmatched_lines_are_indexed_and_quarantined_but_rejects_only_quarantined(
    spark, tmp_path, sink, checkpoint
):
    bad_date_line = LINE.replace("25/Mar", "31/Feb")
    stream = FileStreamFixture(spark, tmp_path, "access_lines").deliver(
        message(log=log) for log in [LINE, "junk", None, bad_date_line]
    )
    ingest.index_access_logs(stream, sink, checkpoint, "web").awaitTermination()
    assert [doc["time_local"] for doc in read_stored_json(sink, "web-2021-03-25")] == [
        "2021-03-25 14:47:36"
    ]
    assert [
        (doc["request"], doc["ts"]) for doc in read_stored_json(sink, "web-2024-03-01")
    ] == [("", NOON)]
    expected_quarantined = [
        ("junk", "no_match"),
        (None, "null_line"),
        (bad_date_line, "bad_time"),
    ]
    assert collect_rows(sink.quarantined("web"), "text", "reason") == sort_rows(
        expected_quarantined
    )


def test_published_events_have_exactly_six_fields_with_explicit_nulls(
    spark, tmp_path, sink, checkpoint
):
    logs = [LINE.replace("evt=pv", "evt=pv&app="), LINE.replace("evt=pv", "evt=%")]
    stream = FileStreamFixture(spark, tmp_path, "access_lines").deliver(
        message(log=log) for log in logs
    )
    ingest.publish_events(stream, sink, checkpoint).awaitTermination()
    assert read_stored_json(sink, "events") == [
        {"evt": "pv", "app": "", "uid": None, "ts": None, "url": None, "action": None}
    ]
    assert collect_rows(sink.quarantined("events"), "reason") == [("bad_escape",)]


@pytest.mark.parametrize("job", [ingest.index_events, ingest.index_page_views])
def test_drops_events_without_timestamp_and_quarantines_invalid_events(
    spark, tmp_path, sink, checkpoint, job
):
    payloads = ["{}", '{"ts":""}', '{"ts":1.5}', "{"]
    stream = FileStreamFixture(spark, tmp_path, "event_messages").deliver(
        message(payload=payload) for payload in payloads
    )
    job(stream, sink, checkpoint, "any").awaitTermination()
    assert collect_rows(sink.quarantined("any"), "reason", "text") == [
        ("bad_ts", '{"ts":1.5}'),
        ("malformed", "{"),
    ]


def test_strict_mode_fails_on_rejected_record(spark, tmp_path, sink, checkpoint):
    stream = FileStreamFixture(spark, tmp_path, "parsed_log_messages").deliver(
        [message(payload="{}")]
    )
    with pytest.raises(StreamingQueryException, match="null_request"):
        ingest.index_logged_events(
            stream, sink, checkpoint, strict=True
        ).awaitTermination()


def test_windows_are_emitted_once_and_late_views_are_stored_separately(
    spark, tmp_path, sink, checkpoint
):
    source = FileStreamFixture(spark, tmp_path, "event_messages")
    late_views = LateViews(spark, str(tmp_path / "late"))

    def process_batch(*events):
        stream = source.deliver(map(as_payload, events))
        ingest.index_page_views(
            stream, sink, checkpoint, max_ahead=MINUTE
        ).awaitTermination()
        late_views.start(stream, f"{checkpoint}-late").awaitTermination()
        return minutes(sink.documents("page-views", PAGE_VIEW_DOCUMENT))

    # Shard 1 goes idle, and a timestamp one day in the future must not close any window.
    assert (
        process_batch(event(0, shard=1), event(65 * SECOND - 1), event(DAY, arrival=0))
        == []
    )
    # A view behind the watermark counts while its window is open. The click advances the watermark and closes it.
    assert process_batch(event(2 * SECOND), event(65 * SECOND, "cli")) == [(0, 2)]
    assert process_batch(event(3 * SECOND), event(MINUTE), event(HOUR)) == [
        (0, 2),
        (1, 2),
    ]
    assert process_batch() == [(0, 2), (1, 2)]
    assert collect_rows(late_views.read(), "delivery", "ts", "watermark_ms") == [
        (3, NOON + 3 * SECOND, NOON + MINUTE)
    ]
    assert collect_rows(sink.quarantined("page-views"), "reason") == [("ts_ahead",)]


def test_windows_close_while_a_shard_is_idle(spark, tmp_path, sink, checkpoint):
    events = [
        event(0, shard=1),
        event(55 * SECOND, shard=1),
        event(64 * SECOND),
        event(115 * SECOND - 1, shard=1),
    ]
    messages = [
        as_payload(row) for row in [*events, event(124 * SECOND), event(125 * SECOND)]
    ]
    stream = FileStreamFixture(spark, tmp_path, "event_messages").deliver(messages)
    ingest.index_page_views(stream, sink, checkpoint).awaitTermination()
    stored_df = sink.documents("page-views", PAGE_VIEW_DOCUMENT)
    closed_windows = with_idle_shards(
        stored_df, make_dataframe(spark, "event_messages", messages)
    )
    assert collect_rows(closed_windows, "ts", "count", "idle_shards") == [
        (NOON, 2, 0),
        (NOON + MINUTE, 2, 1),
    ]


def test_source_is_read_once_for_counts_and_quarantine(
    spark, tmp_path, sink, checkpoint
):
    messages = [as_payload(event(0)), as_payload(event(HOUR)), message(payload="{")]
    query = ingest.index_page_views(
        FileStreamFixture(spark, tmp_path, "event_messages").deliver(messages),
        sink,
        checkpoint,
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        messages
    )
    assert minutes(sink.documents("page-views", PAGE_VIEW_DOCUMENT)) == [(0, 1)]
    assert sink.quarantined("page-views").count() == 1


@pytest.mark.parametrize("stops", [False, True])
def test_recounted_windows_include_late_views(spark, tmp_path, checkpoint, stops):
    source = FileStreamFixture(spark, tmp_path, "event_messages", files_per_batch=1)
    store = IndexStore(spark, str(tmp_path / "indices"))
    late_views = LateViews(spark, str(tmp_path / "late"))
    batches = [
        [event(0), event(70 * SECOND, "cli")],
        [event(3 * SECOND)],
        [event(HOUR, "cli")],
        [event(MINUTE)],
    ]
    for events in batches:
        source.deliver(map(as_payload, events))
        if stops or events is batches[-1]:
            count_query = ingest.index_page_views(source.stream, store, checkpoint)
            late_views.start(source.stream, f"{checkpoint}-late").awaitTermination()
            count_query.awaitTermination()
    archive_df = make_dataframe(
        spark, "event_messages", map(as_payload, sum(batches, []))
    )
    upkeep.recount_late_minutes(
        late_views.read(), archive_df, store, committed_watermark(count_query)
    )
    assert minutes(store.documents("page-views", PAGE_VIEW_DOCUMENT)) == [
        (0, 2),
        (1, 1),
    ]


def test_takeover_keeps_initial_offsets_and_reconciles_all_messages(
    spark, tmp_path, checkpoint
):
    source = FileStreamFixture(spark, tmp_path, "event_messages", files_per_batch=1)
    indices = IndexStore(spark, str(tmp_path / "indices"))
    rejects = IndexStore(spark, str(tmp_path / "rejects"))
    first_batch = [
        message(payload="{"),
        as_payload(event(0)),
        as_payload(event(1, shard=1)),
        message(payload="{}"),
    ]
    second_batch = [as_payload(event(2)), message(payload="[", shard=1)]
    offsets = {0: first_batch[1]["msg_id"]}
    for messages, requested_offsets in [
        (first_batch, offsets),
        (second_batch, {0: 2**62, 1: 2**62}),
    ]:
        unprocessed_df = takeover.filter_after_offsets(
            source.deliver(messages), requested_offsets, checkpoint
        )
        ingest.index_events(
            unprocessed_df, SplitSink(indices, rejects), checkpoint
        ).awaitTermination()
        delete_last_commit(checkpoint)
    reconciliation_df = takeover.reconcile_shards(
        make_dataframe(spark, "event_messages", first_batch + second_batch),
        offsets,
        indices,
        rejects,
    )
    assert collect_rows(reconciliation_df) == [
        (0, offsets[0], second_batch[0]["msg_id"], 2, 1, 1, 0),
        (1, None, second_batch[1]["msg_id"], 0, 1, 0, 1),
    ]
    assert indices.table.manifest().partitions() == {"events-2024-03-01"}


def test_running_deployment_forwards_events_through_topic(spark, tmp_path):
    source = FileStreamFixture(spark, tmp_path, "access_lines")
    deployment = Deployment(spark, str(tmp_path / "site"), every="200 milliseconds")
    active_queries = deployment.start(source.stream)
    try:
        for ts in (NOON, NOON + HOUR):
            source.deliver(
                [
                    message(log=LINE.replace("evt=pv", f"evt=pv&ts={ts}")),
                    message(log=None),
                ]
            )
            for query in active_queries:
                query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    assert collect_rows(deployment.summary(), "index_name", "documents", "views") == [
        ("access-log-2021-03-25", 2, None),
        ("events-2024-03-01", 2, None),
        ("page-views-2024-03-01", 1, 1),
    ]
    assert deployment.topic.quarantined("events").count() == 2


def test_starting_a_job_preserves_session_config(spark, tmp_path, sink, checkpoint):
    original_conf = spark.conf.getAll
    ingest.index_page_views(
        FileStreamFixture(spark, tmp_path, "event_messages").stream, sink, checkpoint
    ).awaitTermination()
    assert spark.conf.getAll == original_conf
