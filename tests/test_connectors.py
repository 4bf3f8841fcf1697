"""Tests for jobs using the Kafka and search connectors, with both services stubbed. Credentials are fake."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hitloom.jobs import ingest
from hitloom.schemas import record_schema
from hitloom.sinks.bulk import BulkClient
from hitloom.sinks.search import BULK_REQUEST, SearchSink, parse_bulk_requests
from hitloom.sources.kafka import records_to_feed
from hitloom.sources.tables import stream_table
from hitloom.specification import load_sql_statements
from tests.compare import assert_matches_sql

pytestmark = pytest.mark.usefixtures("few_state_stores")


@pytest.mark.parametrize(
    ("name", "job", "table", "column"),
    [
        ("job_page_views", ingest.index_page_views, "event_messages", "payload"),
        ("job_access_log_index", ingest.index_access_logs, "access_lines", "log"),
        ("job_event_index", ingest.index_events, "event_messages", "payload"),
        (
            "job_parsed_log_to_events",
            ingest.index_logged_events,
            "parsed_log_messages",
            "payload",
        ),
    ],
)
def test_search_sink_receives_same_documents_as_file_sink(
    spark, tmp_path, checkpoint, awkward_dir, name, job, table, column
):
    def fake_transport(url, headers, body):
        Path(tmp_path, f"{uuid.uuid4().hex}.json").write_text(
            json.dumps({"body": body.decode()})
        )
        return (
            200,
            json.dumps(
                {"items": [{"index": {"status": 201}}] * (body.count(b"\n") // 2)}
            ).encode(),
        )

    messages = stream_table(spark, awkward_dir, table)
    records = messages.select(
        F.col(column).cast("binary"), "shard", "msg_id", "received_at"
    )
    feed = records_to_feed(
        records.toDF("value", "partition", "offset", "timestamp"), column
    )
    sink = SearchSink(
        BulkClient(
            ["https://search.invalid"], "indexer", "made-up", transport=fake_transport
        )
    )
    job(feed, sink, checkpoint).awaitTermination()

    received = parse_bulk_requests(
        spark.read.schema(BULK_REQUEST).json(f"{tmp_path}/*.json"), record_schema("ts")
    )
    documents = (
        received.filter(~F.col("index_name").startswith("quarantine-"))
        .select("index_name", "doc_id")
        .distinct()
    )
    reference_sql = load_sql_statements("hitloom.jobs")[name]
    assert_matches_sql(
        documents.drop("doc_id"),
        f"SELECT index_name FROM ({reference_sql})",
        awkward_dir,
    )
