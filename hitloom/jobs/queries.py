"""Run a job on the tables in a data directory, using a new scratch directory, and return its output."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.functions.clock import NamedZone
from hitloom.jobs import batch, ingest
from hitloom.jobs.deployment import Deployment
from hitloom.operators.documents import (
    ACCESS_LOG_PREFIX,
    EVENTS_PREFIX,
    PAGE_VIEWS_PREFIX,
)
from hitloom.plans.decoding import rejected_lines
from hitloom.schemas import (
    ACCESS_DOCUMENT,
    EVENT,
    EVENT_DOCUMENT,
    LOGGED_EVENT_DOCUMENT,
    PAGE_VIEW_DOCUMENT,
)
from hitloom.sinks.folder import MessageFolder
from hitloom.sinks.indices import IndexStore
from hitloom.sources.tables import read_table, stream_table
from hitloom.workspace import materialize, new_scratch_path


def job_access_log_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines into daily log indices."""
    sink, checkpoint = _create_temp_sink(spark)
    ingest.index_access_logs(
        stream_table(spark, data_dir, "access_lines"), sink, checkpoint
    ).awaitTermination()
    return sink.documents(ACCESS_LOG_PREFIX, ACCESS_DOCUMENT)


def job_log_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines into a topic of tracking events."""
    sink, checkpoint = _create_temp_sink(spark)
    ingest.publish_events(
        stream_table(spark, data_dir, "access_lines"), sink, checkpoint
    ).awaitTermination()
    return sink.read(ingest.EVENT_TOPIC, EVENT)


def job_event_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event messages into daily event indices."""
    sink, checkpoint = _create_temp_sink(spark)
    ingest.index_events(
        stream_table(spark, data_dir, "event_messages"), sink, checkpoint
    ).awaitTermination()
    return sink.documents(EVENTS_PREFIX, EVENT_DOCUMENT)


def job_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event messages into daily indices of finalized per-minute page-view counts."""
    sink, checkpoint = _create_temp_sink(spark)
    ingest.index_page_views(
        stream_table(spark, data_dir, "event_messages"), sink, checkpoint
    ).awaitTermination()
    return sink.documents(PAGE_VIEWS_PREFIX, PAGE_VIEW_DOCUMENT)


def job_parsed_log_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the structured log messages into the fixed index of tracking events."""
    sink, checkpoint = _create_temp_sink(spark)
    messages = stream_table(spark, data_dir, "parsed_log_messages")
    ingest.index_logged_events(messages, sink, checkpoint).awaitTermination()
    return sink.documents(ingest.EVENT_LOG_INDEX, LOGGED_EVENT_DOCUMENT)


def raw_logs_to_all_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole deployment over the raw lines, and summarize every index that it populates."""
    deployment = Deployment(spark, new_scratch_path(spark, "deployment"))
    for query in deployment.start(stream_table(spark, data_dir, "access_lines")):
        query.awaitTermination()
    return deployment.summary()


def raw_logs_to_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily page-view indices from the raw lines."""
    store = IndexStore(spark, new_scratch_path(spark, "backfill"))
    batch.backfill_page_views(read_table(spark, data_dir, "access_lines"), store)
    return store.documents(PAGE_VIEWS_PREFIX, PAGE_VIEW_DOCUMENT)


def access_index_zoned_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily log indices from the raw lines, using Asia/Almaty day boundaries."""
    scratch_dir = new_scratch_path(spark, "backfill")
    store = IndexStore(spark, f"{scratch_dir}/indices")
    reject_store = IndexStore(spark, f"{scratch_dir}/rejects")
    lines = read_table(spark, data_dir, "access_lines")
    batch.backfill_access_logs(
        lines, store, reject_store, zone=NamedZone("Asia/Almaty")
    )
    return store.documents(ACCESS_LOG_PREFIX, ACCESS_DOCUMENT)


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected raw lines to a table."""
    return materialize(
        rejected_lines(read_table(spark, data_dir, "access_lines")), "rejects"
    )


def index_bulk_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tracked events as bulk requests, and return the exported documents."""
    path = new_scratch_path(spark, "bulk-requests")
    batch.export_bulk_requests(read_table(spark, data_dir, "tracked_events"), path)
    return batch.read_bulk_export(spark, path)


def _create_temp_sink(spark: SparkSession) -> tuple[MessageFolder, str]:
    scratch_dir = new_scratch_path(spark, "job")
    return MessageFolder(spark, f"{scratch_dir}/output"), f"{scratch_dir}/checkpoint"
