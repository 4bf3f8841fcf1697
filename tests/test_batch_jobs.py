"""Tests for file conversion, backfill and maintenance jobs: reruns, interruptions and synthetic malformed input."""

import gzip
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from hitloom.functions.clock import DAY, HOUR, MINUTE, NamedZone, Zone
from hitloom.jobs import batch, removal, upkeep
from hitloom.schemas import (
    ACCESS_DOCUMENT,
    ACCESS_LOG,
    EVENT,
    EVENT_DOCUMENT,
    LOG_FIELDS,
    PAGE_VIEW_DOCUMENT,
)
from hitloom.sinks import keyed
from hitloom.sinks.indices import IndexStore
from hitloom.sinks.versioned import VersionedTable
from hitloom.sources.files import read_lines
from hitloom.sources.tables import read_table
from tests.compare import sort_rows, collect_rows
from tests.samples import LINE, NOON, as_payload, event, make_dataframe, message


@pytest.fixture
def files(tmp_path):
    def write_lines(*lines):
        (tmp_path / "input").mkdir()
        (tmp_path / "input" / "lines.log").write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
        return str(tmp_path / "input")

    return write_lines


@pytest.fixture
def store(spark, tmp_path):
    return IndexStore(spark, str(tmp_path / "indices"))


@pytest.fixture
def interrupted(monkeypatch):
    """Return a runner that interrupts a job after it writes its files but before it commits."""

    def fail_commit(*args, **kwargs):
        raise InterruptedError

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(VersionedTable, "commit", fail_commit)
            job(*args)

    return run


def events(spark, *rows):
    return make_dataframe(spark, "tracked_events", rows)


def read_all_data_files(store):
    """Return the lines of every data file in the store, including unreferenced files, keyed by relative path."""
    root = Path(store.table.path)
    return {
        file.relative_to(root): file.read_text().splitlines()
        for file in root.rglob("part-*")
    }


def test_converts_log_files_to_json_with_placeholders_and_quarantine_report(
    spark, tmp_path, files
):
    source = files(LINE.replace("Agent", "代理"), "", LINE.replace("+0800", "local"))
    output = batch.structure_log_files(
        spark, source, str(tmp_path / "output"), processing_ms=7
    )
    stored = collect_rows(
        output.read(batch.LOGS, ACCESS_LOG), "time_local", "http_user_agent"
    )
    assert stored == [(1616654856000, "代理/1.0 (test)"), (7, "")]
    assert collect_rows(output.quarantined(batch.LOGS), "reason") == [
        ("bad_time",),
        ("no_match",),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        batch.structure_log_files(spark, source, output.path)


def test_extracts_events_from_json_logs_and_quarantines_invalid_requests(
    spark, tmp_path, files
):
    source = files(
        json.dumps({"request": "GET /c?evt=%E4%B8%AD&app="}),
        json.dumps({"request": "GET /c?x"}),
        "{}",
    )
    output = batch.extract_event_files(spark, source, str(tmp_path / "output"))
    assert collect_rows(output.read(batch.EVENTS, EVENT), "evt", "app", "uid") == [
        ("中", "", None),
        (None, None, None),
    ]
    assert collect_rows(output.quarantined(batch.EVENTS), "reason") == [
        ("null_request",)
    ]


def test_malformed_json_log_fails_job_without_committing_output(spark, tmp_path, files):
    source = files('{"request": "GET /c?evt=pv"}', '{"time_local": "soon"}')
    with pytest.raises(SparkRuntimeException, match="malformed.*soon"):
        batch.extract_event_files(spark, source, str(tmp_path / "output"))
    assert [
        file.name
        for file in Path(tmp_path, "output").glob("*")
        if file.name != "_temporary"
    ] == []


def test_count_event_files_skips_malformed_lines(spark, files):
    source = files(
        '{"evt":"pv","ts":1}',
        '{"evt":"pv","ts":"59999"}',
        '{"evt":"pv","ts":2',
        "",
        '{"evt":"pv"}',
    )
    assert collect_rows(
        batch.count_event_files(spark, source), "ts", "app", "count"
    ) == [(0, None, 2)]


def test_backfill_overwrites_only_target_days(spark, store):
    def backfill(*queries, days=None):
        lines = [
            message(log=LINE.replace("evt=pv", f"evt=pv&{query}")) for query in queries
        ]
        batch.backfill_page_views(
            make_dataframe(spark, "access_lines", lines), store, days=days
        )
        return collect_rows(
            store.documents("page-views", PAGE_VIEW_DOCUMENT), "index_name", "count"
        )

    today = f"ts={NOON}"
    tomorrow = f"ts={NOON + DAY}"
    target_days = [date(2024, 3, 2)]
    assert backfill(today, today, tomorrow, "%") == backfill(
        today, today, tomorrow, "%"
    )
    counts_with_out_of_range_event = backfill(*[tomorrow] * 3, today, days=target_days)
    assert counts_with_out_of_range_event == [
        ("page-views-2024-03-01", 2),
        ("page-views-2024-03-02", 3),
    ]
    assert collect_rows(
        store.documents("outside-page-views", PAGE_VIEW_DOCUMENT), "ts", "count"
    ) == [(NOON, 1)]
    assert backfill(days=target_days) == [("page-views-2024-03-01", 2)]
    assert collect_rows(store.quarantined("page-views"), "reason") == [("bad_escape",)]


def test_backfill_quarantines_malformed_lines_without_deduplicating(
    spark, store, files
):
    batch.backfill_page_views(read_lines(spark, files("junk", "junk", "junk")), store)
    assert collect_rows(store.quarantined("page-views"), "text") == [("junk",)] * 3


def test_timestamps_are_parsed_in_server_zone_and_partitioned_in_target_zone(
    spark, tmp_path, store
):
    timestamps = [
        "31/Mar/2024:01:30:00",
        "31/Mar/2024:03:30:00",
        "29/Feb/2024:19:59:59",
        "29/Feb/2024:20:00:00",
    ]
    lines = [
        message(log=LINE.replace("25/Mar/2021:14:47:36", ts)) for ts in timestamps
    ] + [message(log=None)]
    rejects = IndexStore(spark, str(tmp_path / "rejects"))
    zones = map(NamedZone, ["Europe/Berlin", "Asia/Almaty"])
    for server_zone, zone in [(Zone(0), Zone(DAY // 2)), zones]:
        batch.backfill_access_logs(
            make_dataframe(spark, "access_lines", lines),
            store,
            rejects,
            "log",
            server_zone,
            zone,
        )
    stored = store.documents("log", ACCESS_DOCUMENT).orderBy("msg_id").collect()
    assert (stored[0].ts, stored[1].ts - stored[0].ts) == (
        Zone(0).millis("2024-03-31 00:30"),
        HOUR,
    )
    assert [(str(row.time_local), row.index_name) for row in stored[2:]] == [
        ("2024-02-29 23:59:59", "log-2024-02-29"),
        ("2024-03-01 00:00:00", "log-2024-03-01"),
    ]
    assert collect_rows(rejects.quarantined("log"), "reason") == [("null_line",)]


def test_merge_accepts_out_of_order_increments(spark, tmp_path):
    counts = upkeep.PageViewCounts(spark, str(tmp_path))
    for increment_id in (0, 2, 1, 2, 0):
        counts.merge(events(spark, *[event(0)] * 10**increment_id), increment_id)
    assert collect_rows(counts.read(), "previous_count", "count") == [(101, 111)]


def test_merge_is_idempotent_across_retries(spark, tmp_path, interrupted):
    counts = upkeep.PageViewCounts(spark, str(tmp_path))
    counts.merge(
        events(
            spark, event(0, url=None), event(MINUTE, url="kept"), event(-DAY, url="old")
        ),
        0,
    )
    increment_df = events(
        spark, event(1, url=None), event(2, url=None), event(3, url="")
    )
    interrupted(counts.merge, increment_df, 1)
    assert counts.read().count() == 3
    counts.merge(increment_df, 1)
    upkeep.PageViewCounts(spark, str(tmp_path)).merge(increment_df, 1)
    expected = [(None, 1, 3), ("", None, 1), ("kept", 1, 1), ("old", 1, 1)]
    assert collect_rows(counts.read(), "url", "previous_count", "count") == sort_rows(
        expected
    )


def test_merge_splits_daily_partition_across_tasks(spark, tmp_path, monkeypatch):
    original_add_counts = upkeep._add_counts
    rows_per_task = []

    def spy_add_counts(df):
        rows_per_task.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_add_counts(df)

    monkeypatch.setattr(upkeep, "_add_counts", spy_add_counts)
    monkeypatch.setattr(keyed, "_ROWS_PER_TASK", 100)
    counts = upkeep.PageViewCounts(spark, str(tmp_path))
    counts.merge(events(spark, *[event(0, url=str(page)) for page in range(3_000)]), 0)
    counts.merge(events(spark, event(0, url="7")), 1)
    assert sum(rows_per_task) == 3_001
    assert max(rows_per_task) <= 150
    assert collect_rows(counts.read(), "previous_count", "count") == [
        (1, 1)
    ] * 2_999 + [(1, 2)]


def test_late_minutes_are_recounted_after_watermark_commit(spark, store, interrupted):
    views = [event(offset_ms, app=None) for offset_ms in range(3)] + [
        event(0, app=""),
        event(DAY),
        event(MINUTE),
    ]
    archive = make_dataframe(spark, "event_messages", map(as_payload, views))
    rows = [
        (2, NOON, NOON + HOUR),
        (3, NOON + 2, NOON + 2 * DAY),
        (3, NOON + DAY, NOON + 2 * DAY),
    ]
    late_events = spark.createDataFrame(
        rows, "delivery int, ts bigint, watermark_ms bigint"
    )

    def recount(committed_watermark):
        upkeep.recount_late_minutes(late_events, archive, store, committed_watermark)
        return collect_rows(
            store.documents("page-views", PAGE_VIEW_DOCUMENT), "app", "ts", "count"
        )

    expected = [(None, NOON, 3), ("", NOON, 1), ("shop", NOON + DAY, 1)]
    assert recount(NOON + HOUR) == sort_rows(expected[:2])
    interrupted(recount, NOON + 2 * DAY)
    assert recount(NOON + 2 * DAY) == recount(NOON + 2 * DAY) == sort_rows(expected)


def test_rebuilds_only_indices_with_new_documents(spark, store, interrupted):
    yesterday = event(-DAY)
    today = event(0)
    late = event(1)
    tomorrow = event(DAY)
    upkeep.update_event_indices(events(spark, yesterday, today, today), store)
    unchanged_folders = store.folders("events-2024-02-29")
    incoming_df = events(spark, yesterday, today, late, late, tomorrow)
    interrupted(upkeep.update_event_indices, incoming_df, store)
    assert upkeep.update_event_indices(incoming_df, store) == [
        "events-2024-03-01",
        "events-2024-03-02",
    ]
    assert upkeep.update_event_indices(incoming_df, store) == []
    assert store.folders("events-2024-02-29") == unchanged_folders
    assert len(store.folders("events")) == 3
    expected = [(row["msg_id"],) for row in (yesterday, today, late, tomorrow)]
    assert collect_rows(
        store.documents("events", EVENT_DOCUMENT), "msg_id"
    ) == sort_rows(expected)


def test_compaction_deduplicates_without_changing_records_or_increasing_file_count(
    spark, store, awkward_dir, interrupted
):
    records = read_table(spark, awkward_dir, "access_records").select(
        "msg_id", *LOG_FIELDS
    )

    def count_files_per_index():
        return {
            index: len(sizes)
            for index, sizes in store.table.file_sizes(
                store.folders("access-log")
            ).items()
        }

    def read_stored_rows():
        return collect_rows(
            store.documents("access-log", records.schema).drop("index_name")
        )

    upkeep.load_access_records(records.repartition(4), store)
    initial_file_counts = count_files_per_index()
    interrupted(upkeep.compact_indices, store)
    assert read_stored_rows() == collect_rows(records)
    upkeep.compact_indices(store, file_bytes=1_000)
    assert read_stored_rows() == collect_rows(records.distinct())
    assert all(
        1 <= num_files <= initial_file_counts[index]
        for index, num_files in count_files_per_index().items()
    )
    assert max(count_files_per_index().values()) > 1
    compacted_manifest = store.table.manifest()
    upkeep.compact_indices(store)
    assert store.table.manifest() == compacted_manifest
    upkeep.load_access_records(records, store)
    upkeep.compact_indices(store)
    assert read_stored_rows() == collect_rows(records.distinct())
    assert count_files_per_index() == dict.fromkeys(initial_file_counts, 1)


def test_compaction_rejects_documents_without_msg_id(spark, store):
    records = make_dataframe(
        spark, "access_records", [message(), message()]
    ).withColumn("msg_id", F.lit(None).cast("bigint"))
    upkeep.load_access_records(records, store)
    with pytest.raises(
        SparkRuntimeException, match="no msg_id in index access-log-undated"
    ):
        upkeep.compact_indices(store)
    assert store.table.read().count() == 2


def test_compaction_deletes_own_stale_files_and_lists_those_from_earlier_runs(
    spark, store
):
    records = make_dataframe(
        spark, "access_records", [message(time_local=NOON)] * 2
    ).coalesce(1)
    upkeep.load_access_records(records, IndexStore(spark, store.table.path))
    earlier_folders = store.folders("access-log")
    upkeep.load_access_records(records, store)
    upkeep.compact_indices(store)
    store.table.release()
    assert store.table.unreferenced() == earlier_folders
    data_files = read_all_data_files(store)
    assert {file.parts[0] for file in data_files} == {"target=access-log-2024-03-01"}
    assert [
        len(lines)
        for file, lines in data_files.items()
        if str(file.parent) not in earlier_folders
    ] == [1]


def test_drops_only_expired_indices_with_given_prefixes(spark, store, interrupted):
    def load_records(target_store, prefix, *ages):
        records = [
            message(time_local=None if age is None else NOON - age * DAY)
            for age in ages
        ]
        upkeep.load_access_records(
            make_dataframe(spark, "access_records", records), target_store, prefix
        )

    def drop_expired():
        report = removal.drop_expired_indices(store, ["log"], date(2024, 3, 1), 7)
        return {
            row.age_days: (row.dropped, row.documents_after, row.bytes_freed > 0)
            for row in report.collect()
        }

    load_records(IndexStore(spark, store.table.path), "log", 9)
    load_records(store, "log", -1, 7, 8, None)
    load_records(store, "log-archive", 8)
    files_before = read_all_data_files(store)
    retained = dict.fromkeys([-1, 7, None], (False, 1, False))
    interrupted(drop_expired)
    assert drop_expired() == retained | {8: (True, 0, True), 9: (True, 0, False)}
    assert drop_expired() == retained
    assert [
        file.parts[0]
        for file in files_before.keys() - read_all_data_files(store).keys()
    ] == ["target=log-2024-02-22"]
    assert [folder.partition("/")[0] for folder in store.table.unreferenced()] == [
        "target=log-2024-02-21"
    ]


def test_erasure_purges_visitor_data_and_preserves_other_documents(
    spark, store, interrupted
):
    requests = ["GET /c?uid=%61nn", "GET /c?uid=Ann", "GET /c?uid=ann&=", None]
    upkeep.load_access_records(
        make_dataframe(
            spark, "access_records", [message(request=text) for text in requests]
        ),
        store,
    )
    upkeep.update_event_indices(
        events(spark, event(0), event(DAY, uid=None), event(DAY, uid="")), store
    )
    lines_before = sum(read_all_data_files(store).values(), [])
    unchanged_folders = store.folders("events-2024-03-02")
    visitors = spark.createDataFrame([("ann",), ("ann",), ("",), (None,)], "uid string")
    expected_report = [
        ("access-log-undated", 4, 3, 1),
        ("events-2024-03-01", 1, 0, 1),
        ("events-2024-03-02", 2, 2, 0),
    ]
    assert collect_rows(removal.erase_visitors(store, visitors)) == expected_report
    retained_lines = [
        line for line in lines_before if "%61nn" not in line and '"ann"' not in line
    ]
    assert sorted(sum(read_all_data_files(store).values(), [])) == sorted(
        retained_lines
    )
    assert store.folders("events-2024-03-02") == unchanged_folders
    assert collect_rows(removal.erase_visitors(store, visitors), "erased_visitors") == [
        (0,),
        (0,),
    ]
    interrupted(
        removal.erase_visitors, store, spark.createDataFrame([("Ann",)], "uid string")
    )
    assert store.table.read().count() == len(retained_lines)


def test_erasure_in_later_run_preserves_compression(spark, store):
    records = [
        message(time_local=NOON, request=f"GET /c?uid={n % 10}") for n in range(1_000)
    ]
    upkeep.load_access_records(make_dataframe(spark, "access_records", records), store)
    gzip_store = IndexStore(spark, store.table.path, compression="gzip")
    upkeep.update_event_indices(
        events(spark, *[event(n, uid=str(n % 10)) for n in range(1_000)]), gzip_store
    )
    retained_lines = [
        line
        for (line,) in collect_rows(store.table.read(), "value")
        if "uid=3" not in line and '"3"' not in line
    ]

    report = removal.erase_visitors(
        IndexStore(spark, store.table.path),
        spark.createDataFrame([("3",)], "uid string"),
    )
    assert (
        collect_rows(report, "documents_before", "documents_after")
        == [(1_000, 900)] * 2
    )
    data_files = [
        file
        for folder in store.folders("")
        for file in Path(store.table.path, folder).glob("part-*")
    ]
    decompressed = b"".join(gzip.decompress(file.read_bytes()) for file in data_files)
    assert sorted(decompressed.decode().splitlines()) == sorted(retained_lines)
    assert sum(file.stat().st_size for file in data_files) < len(decompressed) / 4
