"""Tests for versioned tables, bulk requests and the Kafka connectors. Hosts and credentials are fake."""

import base64
import json
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from hitloom.sinks import bulk, versioned
from hitloom.sinks.kafka import KafkaSink, to_kafka_records
from hitloom.sinks.keyed import KeyedTable
from hitloom.sinks.search import SearchSink, bulk_requests
from hitloom.sinks.versioned import BatchId, ConflictError, VersionedTable
from hitloom.sources.kafka import KafkaSource, records_to_feed
from tests.compare import collect_rows

COUNTS_SCHEMA = "key string, total bigint, part string"
MESSAGES_SCHEMA = "target string, doc_id string, value string"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, "part")


@pytest.fixture
def counts(spark):
    return lambda *rows: spark.createDataFrame(list(rows), COUNTS_SCHEMA).coalesce(1)


def add_totals(rows):
    return rows.groupBy("key", "part").agg(F.sum("total").alias("total"))


def test_staged_rows_are_invisible_until_committed(table, counts):
    staged = table.stage(counts(("a", 1, "x=y/z")))
    assert collect_rows(table.read()) == []
    assert len(table.unreferenced()) == 1
    table.commit(staged)
    assert collect_rows(table.read(table.manifest().folders_of(["x=y/z"]))) == [
        ("a", 1, "x=y/z")
    ]
    assert table.unreferenced() == []


def test_batch_append_is_idempotent_per_writer(table, counts):
    for batch_id in [
        BatchId("one", 0),
        BatchId("one", 0),
        BatchId("two", 0),
        BatchId("one", 1),
        BatchId("one", 0),
    ]:
        table.append(counts(("a", 1, "p")), batch_id)
    assert table.read().count() == 3


def test_rewrite_preserves_concurrent_appends_and_rejects_stale_input(table, counts):
    table.append(counts(("old", 1, "p")))
    original_folders = table.manifest().folders
    table.append(counts(("meanwhile", 1, "p")))
    table.commit(table.stage(counts(("new", 1, "p"))), original_folders)
    assert collect_rows(table.read(), "key") == [("meanwhile",), ("new",)]
    with pytest.raises(ConflictError):
        table.commit([], original_folders)


def test_cleanup_deletes_only_superseded_writes_from_same_instance(
    spark, table, counts, monkeypatch
):
    monkeypatch.setattr(versioned, "GRACE_COMMITS", 1)
    VersionedTable(spark, table.path, COUNTS_SCHEMA, "part").append(
        counts(("earlier run", 0, "p"))
    )
    folders = table.manifest().folders
    for total in (1, 2, 3):
        table.commit(table.stage(counts(("a", total, "p"))), folders[-1:])
        folders += table.manifest().folders
    assert [Path(table.path, folder).exists() for folder in folders] == [
        True,
        False,
        True,
        True,
    ]


def test_concurrent_commits_do_not_delete_staged_writes(table, counts, monkeypatch):
    monkeypatch.setattr(versioned, "GRACE_COMMITS", 0)
    staged = table.stage(counts(("slow", 1, "p")))
    table.append(counts(("fast", 1, "p")))
    table.commit(staged)
    assert collect_rows(table.read(), "key") == [("fast",), ("slow",)]


@pytest.mark.parametrize("max_layers", [1, 3])
def test_upserts_merge_by_key_and_leave_other_partitions_unchanged(
    table, counts, max_layers
):
    keyed_table = KeyedTable(table, add_totals, max_layers)
    keyed_table.upsert(counts((None, 1, "busy"), ("b", 7, "quiet")), BatchId("test", 0))
    untouched_folders = table.manifest().folders_of(["quiet"])
    for batch_number in [1, 2, 2, 3, 4]:
        keyed_table.upsert(counts((None, 1, "busy")), BatchId("test", batch_number))
        assert len(table.manifest().folders_of(["busy"])) <= max_layers
    assert dict(collect_rows(keyed_table.read(), "key", "total")) == {None: 5, "b": 7}
    assert table.manifest().folders_of(["quiet"]) == untouched_folders


def test_compaction_merges_small_layers_without_rewriting_large_layer(
    spark, table, counts
):
    keyed_table = KeyedTable(table, add_totals, max_layers=2)
    keyed_table.upsert(
        counts(*[(f"key {i}", i, "p") for i in range(5_000)]), BatchId("test", 0)
    )
    large_layer_folders = table.manifest().folders
    for batch_number in range(1, 5):
        keyed_table.upsert(counts(("key 0", 1, "p")), BatchId("test", batch_number))
    assert table.manifest().folders[:-1] == large_layer_folders
    assert keyed_table.read().filter("key = 'key 0'").first().total == 4


def test_bulk_requests_respect_document_and_byte_limits(spark):
    sizes = [3] * 12 + [100, 100, 900, 3]
    rows = [
        (
            "logs",
            str(n) if n else None,
            json.dumps({"x": "中" * size}, ensure_ascii=False),
        )
        for n, size in enumerate(sizes)
    ]
    requests = bulk_requests(
        spark.createDataFrame(rows, MESSAGES_SCHEMA).coalesce(2),
        max_documents=5,
        max_bytes=700,
    ).collect()
    assert len({request.request_id for request in requests}) == len(requests)
    for _, body in requests:
        assert body.count("\n") == 2 or (
            body.count("\n") <= 10 and len(body.encode()) <= 700
        )
    lines = "".join(request.body for request in requests).splitlines()
    assert lines[1::2] == [value for _, _, value in rows]
    assert lines[0:3:2] == [
        '{"index":{"_index":"logs"}}',
        '{"index":{"_index":"logs","_id":"1"}}',
    ]


class FakeTransport:
    """A transport with canned responses, each an exception, an HTTP status, or a list of per-document statuses."""

    def __init__(self, *responses):
        self.answers, self.calls = list(responses), []
        hosts = ["https://a.invalid", "https://b.invalid/"]
        self.client = bulk.BulkClient(
            hosts, "indexer", "made-up", attempts=4, backoff_seconds=0, transport=self
        )

    def __call__(self, url, headers, body):
        self.calls.append((url, headers, body))
        response = self.answers.pop(0)
        if isinstance(response, Exception):
            raise response
        if isinstance(response, int):
            return response, b""
        return (
            200,
            json.dumps(
                {
                    "items": [
                        {"index": {"_id": "7", "status": status}} for status in response
                    ]
                }
            ).encode(),
        )


def test_resends_only_documents_with_retryable_failures():
    transport = FakeTransport(ConnectionError(), 503, [201, 429, 200], [201])
    transport.client.send([b"a", b"b", b"c"])
    assert [body for _, _, body in transport.calls] == [b"abc", b"abc", b"abc", b"b"]
    assert [url for url, _, _ in transport.calls[:2]] == [
        "https://a.invalid/_bulk",
        "https://b.invalid/_bulk",
    ]
    assert (
        transport.calls[0][1]["Authorization"]
        == f"Basic {base64.b64encode(b'indexer:made-up').decode()}"
    )


@pytest.mark.parametrize(
    ("answers", "reason"),
    [
        ([[400]], "document 7 was refused"),
        ([401], "status 401"),
        ([429] * 4, "after 4 attempts"),
    ],
)
def test_bulk_failures_raise_without_leaking_password(answers, reason):
    client = FakeTransport(*answers).client
    with pytest.raises(bulk.BulkError, match=reason) as exc_info:
        client.send([b"a"])
    assert "made-up" not in f"{exc_info.value} {SearchSink(client)}"


def test_rejected_document_fails_spark_job(spark):
    response = (
        b'{"items": [{"index": {"_id": "1", "status": 400, "error": "bad mapping"}}]}'
    )
    sink = SearchSink(
        bulk.BulkClient(
            ["https://a.invalid"], transport=lambda *request: (200, response)
        )
    )
    with pytest.raises(PythonException, match="bad mapping"):
        sink.write(spark.createDataFrame([("logs", "1", "{}")], MESSAGES_SCHEMA))


def test_kafka_credentials_appear_in_options_but_not_in_repr():
    auth = {"sasl.jaas.config": "made-up"}
    source = KafkaSource("a:9092", "logs", "indexer", client_options=auth)
    sink = KafkaSink("b:9092", auth)
    assert source.options() == {
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "logs",
        "groupIdPrefix": "indexer",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "1000000",
        "kafka.sasl.jaas.config": "made-up",
    }
    assert sink.options() == {
        "kafka.bootstrap.servers": "b:9092",
        "kafka.sasl.jaas.config": "made-up",
    }
    assert "made-up" not in f"{source} {sink}"


def test_kafka_records_convert_to_feed_with_unique_message_ids(spark):
    rows = [("中".encode(), 0, 1), (b"\xe9", 1, 1), (None, 1, 0)]
    records_df = spark.createDataFrame(
        rows, "value binary, partition int, offset bigint"
    )
    feed_df = records_to_feed(
        records_df.withColumn("timestamp", F.current_timestamp()), "log"
    )
    assert set(collect_rows(feed_df, "msg_id", "shard", "log")) == {
        (65536, 0, "中"),
        (65537, 1, "\ufffd"),
        (1, 1, None),
    }


def test_published_records_have_no_key(spark):
    records_df = to_kafka_records(
        spark.createDataFrame([("events", "1", "{}")], MESSAGES_SCHEMA)
    )
    assert [row.asDict() for row in records_df.collect()] == [
        {"topic": "events", "value": b"{}"}
    ]
