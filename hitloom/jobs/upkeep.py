"""Maintenance jobs that correct stored results for late-arriving and duplicate data.

Every job here ends in one atomic commit, so an interrupted run changes nothing and is safe to
retry.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hitloom.functions.clock import MINUTE, SITE_ZONE, Zone, floor_to
from hitloom.functions.text import empty_to_null
from hitloom.operators import documents
from hitloom.operators.documents import message, route
from hitloom.operators.events import (
    is_view,
    count_views_per_minute,
    get_timestamped_events,
)
from hitloom.operators.parsing import drop_rejected, parse_timed_messages
from hitloom.schemas import (
    EVENT_DOCUMENT,
    EVENT_FIELDS,
    LOG_FIELDS,
    PAGE_VIEW_DOCUMENT,
    record_schema,
)
from hitloom.sinks.indices import IndexStore
from hitloom.sinks.keyed import KeyedTable
from hitloom.sinks.versioned import (
    BatchId,
    Manifest,
    VersionedTable,
    partition_of,
    get_partition_values,
)
from hitloom.streaming.page_views import MAX_AHEAD
from hitloom.workspace import materialize

_MINUTE_KEY_COLUMNS = ("ts", "app", "url")


class PageViewCounts:
    """A stored table of page-view counts per minute, app and url, updated by numbered increments."""

    schema = "ts bigint, app string, url string, count bigint, added bigint, turn bigint, day date"
    _WRITER = "increments"

    def __init__(self, spark: SparkSession, path: str, zone: Zone = SITE_ZONE) -> None:
        self._stored = KeyedTable(
            VersionedTable(spark, path, self.schema, "day"),
            _add_counts,
            keys=_MINUTE_KEY_COLUMNS,
        )
        self._zone = zone

    def merge(self, events: DataFrame, increment_id: int) -> None:
        """Add the page views in ``events`` to the counts, rewriting only the affected day partitions.

        Increments may arrive in any order; merging the same ``increment_id`` again is a no-op.
        """
        # If a concurrent merge commits this batch number first, retry with the next one.
        while True:
            manifest = self._stored.table.manifest()
            merged_ranges = manifest.progress.get("increments", [])
            if any(first <= increment_id <= last for first, last in merged_ranges):
                return
            batch_number = manifest.applied.get(self._WRITER, -1) + 1
            updates = count_views_per_minute(events).withColumns(
                {
                    "added": F.col("count"),
                    "turn": F.lit(batch_number).cast("bigint"),
                    "day": self._zone.day("ts"),
                }
            )
            self._stored.upsert(
                updates,
                BatchId(self._WRITER, batch_number),
                {"increments": _add_to_ranges(merged_ranges, increment_id)},
            )

    def read(self) -> DataFrame:
        """Return each ``count`` and its ``previous_count`` before the last increment (null for rows it inserted)."""
        last_batch = self._stored.table.manifest().applied.get(self._WRITER)
        previous_count = F.col("count") - F.when(
            F.col("turn") == last_batch, F.col("added")
        ).otherwise(0)
        return self._stored.read().select(
            "ts",
            "app",
            "url",
            F.nullifzero(previous_count).alias("previous_count"),
            "count",
        )


def _add_to_ranges(ranges: list[list[int]], number: int) -> list[list[int]]:
    """Return the inclusive ``ranges`` with ``number`` added, merging adjacent ranges to keep the list short."""
    merged = []
    for first, last in sorted([*ranges, [number, number]]):
        if merged and merged[-1][1] + 1 == first:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged


def _add_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", *_MINUTE_KEY_COLUMNS).agg(
        F.sum("count").alias("count"),
        F.max_by("added", "turn").alias("added"),
        F.max("turn").alias("turn"),
    )


def recount_late_minutes(
    late_views: DataFrame,
    event_messages: DataFrame,
    store: IndexStore,
    committed_watermark: int,
    prefix: str = documents.PAGE_VIEWS_PREFIX,
    zone: Zone = SITE_ZONE,
    max_ahead: int | None = MAX_AHEAD,
) -> None:
    """Recompute the minute windows that have rows in a ``LateViews`` table, and replace them in their indices.

    The late views only identify the affected windows, so it doesn't matter which of them the stream counted.
    ``event_messages`` must contain all views in those windows. ``committed_watermark`` comes from the
    counting stream; deliveries beyond it are deferred to a later run. The store records the
    last repaired delivery, so this can run on a schedule alongside the stream.
    """
    writer_id = f"late-views-of-{prefix}"
    manifest = store.table.manifest()
    is_new = F.col("delivery") > manifest.applied.get(writer_id, 0)
    pending_views = late_views.filter(
        is_new & (F.col("watermark_ms") <= committed_watermark)
    )
    index_name = documents.daily_index_name(prefix, "ts", zone)
    last_delivery, indices = pending_views.agg(
        F.max("delivery"), F.collect_set(index_name)
    ).first()
    if not indices:
        return
    minute = floor_to("ts", MINUTE).alias("ts")
    late_minutes = materialize(pending_views.select(minute).distinct(), "late-minutes")
    views = drop_rejected(parse_timed_messages(event_messages, max_ahead)).filter(
        is_view()
    )
    recounted = (
        views.groupBy(minute, "app", "url").count().join(late_minutes, "ts", "semi")
    )
    replaced_folders = manifest.folders_of(indices)
    unchanged = (
        store.decode(replaced_folders, PAGE_VIEW_DOCUMENT)
        .join(late_minutes, "ts", "anti")
        .select(*recounted.columns)
    )
    counts = documents.to_page_view_documents(unchanged.union(recounted), prefix, zone)
    staged_folders = store.stage(route(counts, documents.page_view_message()))
    store.table.commit(
        staged_folders, replaced_folders, BatchId(writer_id, last_delivery)
    )


def update_event_indices(
    events: DataFrame,
    store: IndexStore,
    prefix: str = documents.EVENTS_PREFIX,
    zone: Zone = SITE_ZONE,
) -> list[str]:
    """Rebuild the daily indices that receive new documents from ``events``, and return their names.

    Events whose ``msg_id`` is already in their index are skipped. Only the day partitions covered by
    the events are read, and only those with new documents are rewritten.
    """
    deduplicated = (
        get_timestamped_events(events).select("msg_id", *EVENT_FIELDS).distinct()
    )
    document = message(F.col("index_name"), EVENT_DOCUMENT.names, F.col("msg_id"))
    staged = Manifest(
        folders=store.stage(
            route(documents.to_event_documents(deduplicated, prefix, zone), document)
        )
    )
    current = store.table.manifest()
    existing_indices = staged.partitions() & current.partitions()
    new_indices = staged.partitions() - existing_indices

    def get_new_documents(indices: Collection[str]) -> DataFrame:
        incoming, existing = (
            _with_doc_ids(store.table.read(manifest.folders_of(indices)))
            for manifest in (staged, current)
        )
        return incoming.join(existing, ["target", "doc_id"], "anti").drop("doc_id")

    updated_indices = (
        get_partition_values(get_new_documents(existing_indices), "target")
        if existing_indices
        else []
    )
    replaced_folders = current.folders_of(updated_indices)
    rewritten_folders = (
        store.stage(
            store.table.read(replaced_folders).unionByName(
                get_new_documents(updated_indices)
            )
        )
        if updated_indices
        else []
    )
    store.table.commit(
        staged.folders_of(new_indices) + rewritten_folders,
        replaced_folders,
        scratch=staged.folders,
    )
    return sorted([*new_indices, *updated_indices])


def build_update_report(
    store: IndexStore, before: Collection[str], prefix: str = documents.EVENTS_PREFIX
) -> DataFrame:
    """Report document and visitor counts per event index; ``before`` lists the pre-update folders to compare."""
    rebuilt_indices = {
        partition_of(folder) for folder in set(store.folders(prefix)).difference(before)
    }
    after = (
        store.documents(prefix, EVENT_DOCUMENT)
        .groupBy("index_name")
        .agg(
            F.count("*").alias("documents_after"),
            F.count_distinct(empty_to_null("uid")).alias("visitors"),
        )
        .withColumn("rebuilt", F.col("index_name").isin(rebuilt_indices))
    )
    return _with_documents_before(after, store, before)


def load_access_records(
    records: DataFrame,
    store: IndexStore,
    prefix: str = documents.ACCESS_LOG_PREFIX,
    zone: Zone = SITE_ZONE,
) -> None:
    """Append structured logs unchanged to daily indices, or to ``<prefix>-undated`` without a valid timestamp."""
    index_name = documents.daily_index_name(prefix, documents.valid_record_time(), zone)
    store.append(
        route(records, message(index_name, ["msg_id", *LOG_FIELDS], F.col("msg_id")))
    )


def compact_indices(
    store: IndexStore,
    prefix: str = documents.ACCESS_LOG_PREFIX,
    file_bytes: int = 256 << 20,
) -> None:
    """Compact the indices whose names start with ``prefix``, deduplicating each by ``msg_id``.

    The target file size is ``file_bytes``, but an index's file count never increases. Indices
    unchanged since their last compaction are skipped, and concurrently appended documents are
    preserved. Replaced files are retained for active readers: see ``VersionedTable.release``.
    """
    manifest = store.table.manifest()
    compacted_folders = set(manifest.progress.get("compact", [])).intersection(
        manifest.folders
    )
    pending_indices = {
        partition_of(folder)
        for folder in manifest.folders
        if folder not in compacted_folders
    }
    folders = manifest.folders_of(
        [index for index in pending_indices if index.startswith(prefix)]
    )
    if not folders:
        return
    file_sizes = store.table.file_sizes(folders)
    file_counts = [
        min(len(sizes), sum(sizes) // file_bytes + 1) for sizes in file_sizes.values()
    ]
    file_number = F.pmod(
        F.xxhash64("doc_id"),
        F.map_from_arrays(F.lit(list(file_sizes)), F.lit(file_counts))[F.col("target")],
    )
    deduplicated = (
        _with_doc_ids(store.table.read(folders))
        .groupBy("target", "doc_id")
        .agg(F.min("value").alias("value"))
    )
    staged_folders = store.table.stage(
        deduplicated.repartition(sum(file_counts), "target", file_number)
    )
    store.table.commit(
        staged_folders,
        folders,
        progress={
            "compact": sorted(compacted_folders.difference(folders)) + staged_folders
        },
    )


def build_compaction_report(
    store: IndexStore,
    before: Collection[str],
    prefix: str = documents.ACCESS_LOG_PREFIX,
) -> DataFrame:
    """Report document counts, id range and file count per index; ``before`` lists the pre-compaction folders."""
    after = (
        store.documents(prefix, record_schema("msg_id", msg_id=LongType()))
        .withColumn("file", F.input_file_name())
        .groupBy("index_name")
        .agg(
            F.count("*").alias("documents_after"),
            F.min("msg_id").alias("min_msg_id"),
            F.max("msg_id").alias("max_msg_id"),
            F.count_distinct("file").alias("files_after"),
        )
    )
    return _with_documents_before(after, store, before)


def _with_documents_before(
    after: DataFrame, store: IndexStore, before: Collection[str]
) -> DataFrame:
    return (
        store.counts(before, "documents_before")
        .join(after, "index_name", "right")
        .fillna({"documents_before": 0})
    )


def _with_doc_ids(df: DataFrame) -> DataFrame:
    """Add each document's ``msg_id`` as ``doc_id``. Fail if it is missing, as duplicates would look like new hits."""
    missing_id_error = F.raise_error(
        F.concat(F.lit("a document has no msg_id in index "), "target")
    )
    return df.withColumn(
        "doc_id", F.coalesce(F.get_json_object("value", "$.msg_id"), missing_id_error)
    )
