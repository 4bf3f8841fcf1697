"""Delete documents from the stored indices to enforce retention and fulfill visitor erasure requests.

Each job makes one atomic commit, after which no reader of the store sees the documents. It then deletes
the replaced files written by this run. The library never deletes files written by an earlier run, so
those stay on disk until their owner removes the paths listed by ``store.table.unreferenced()``. An
erasure is complete only after that.
"""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.text import all_non_empty
from hitloom.operators.documents import ACCESS_LOG_PREFIX, EVENTS_PREFIX
from hitloom.operators.joins import lookup_join, map_lookup
from hitloom.operators.parsing import parse_requests
from hitloom.sinks.indices import IndexStore
from hitloom.sinks.versioned import partition_of, get_partition_values
from hitloom.workspace import materialize

_EVENT_COLUMNS = ("evt", "uid", "action")


def drop_expired_indices(
    store: IndexStore, prefixes: Collection[str], today: date, max_age_days: int
) -> DataFrame:
    """Drop the daily indices that are more than ``max_age_days`` old; undated indices are retained.

    Returns each index's ``age_days``, whether it was ``dropped``, its document counts before and after,
    and the ``bytes_freed`` on disk by this run.
    """
    folders = [folder for prefix in prefixes for folder in store.family(prefix)]
    date_matches = {
        index: re.search(r"\d{4}-\d\d-\d\d\Z", index)
        for index in map(partition_of, folders)
    }
    ages = {
        index: (today - date.fromisoformat(match[0])).days
        for index, match in date_matches.items()
        if match
    }
    expired = [
        folder
        for folder in folders
        if ages.get(partition_of(folder), max_age_days) > max_age_days
    ]
    folder_sizes = {
        folder: sum(store.table.file_sizes([folder])[partition_of(folder)])
        for folder in expired
    }
    counts_before = materialize(store.counts(folders, "documents_before"), "retention")

    if expired:
        store.table.commit([], expired)
    store.table.release()

    bytes_freed = dict.fromkeys(date_matches, 0)
    for folder in set(expired).difference(store.table.unreferenced()):
        bytes_freed[partition_of(folder)] += folder_sizes[folder]
    age = map_lookup("index_name", ages, "map<string, int>")
    return _with_documents_after(counts_before, store, prefixes).select(
        "index_name",
        age.alias("age_days"),
        (age > max_age_days).eqNullSafe(True).alias("dropped"),
        "documents_before",
        "documents_after",
        map_lookup("index_name", bytes_freed, "map<string, bigint>").alias(
            "bytes_freed"
        ),
    )


def erase_visitors(
    store: IndexStore,
    visitors: DataFrame,
    events_prefix: str = EVENTS_PREFIX,
    logs_prefix: str = ACCESS_LOG_PREFIX,
) -> DataFrame:
    """Delete documents whose ``uid`` is in ``visitors`` by rewriting the affected event and log indices.

    Returns each index's document counts before and after, and its number of ``erased_visitors``.
    """
    erasure_uids = materialize(
        visitors.filter(all_non_empty("uid")).select("uid").distinct(), "erasure-list"
    )
    should_erase = F.col("listed_uid").isNotNull()

    def flag_for_erasure(folders: Collection[str]) -> DataFrame:
        documents = _read_with_event_fields(store, folders, logs_prefix)
        return lookup_join(
            documents,
            erasure_uids.withColumn("listed_uid", F.col("uid")),
            ["uid"],
            "left",
        )

    folders_before = store.family(events_prefix) + store.family(logs_prefix)
    by_index = flag_for_erasure(folders_before).groupBy(
        F.col("target").alias("index_name")
    )
    agg_exprs = F.count("*").alias("documents_before"), F.count_distinct(
        "listed_uid"
    ).alias("erased_visitors")
    counts_before = materialize(by_index.agg(*agg_exprs), "erasure")

    affected_indices = set(
        get_partition_values(counts_before.filter("erased_visitors > 0"), "index_name")
    )
    if replaced_folders := [
        folder for folder in folders_before if partition_of(folder) in affected_indices
    ]:
        store.table.commit(
            store.stage(flag_for_erasure(replaced_folders).filter(~should_erase)),
            replaced_folders,
        )
    store.table.release()
    report = _with_documents_after(counts_before, store, [events_prefix, logs_prefix])
    return report.select(
        "index_name", "documents_before", "documents_after", "erased_visitors"
    )


def read_stored_events(
    store: IndexStore,
    events_prefix: str = EVENTS_PREFIX,
    logs_prefix: str = ACCESS_LOG_PREFIX,
) -> DataFrame:
    """Return ``evt``, ``uid`` and ``action`` for every stored event and log record, for building an erasure list."""
    return _read_with_event_fields(
        store, store.family(events_prefix) + store.family(logs_prefix), logs_prefix
    ).select(*_EVENT_COLUMNS)


def _read_with_event_fields(
    store: IndexStore, folders: Collection[str], logs_prefix: str
) -> DataFrame:
    """Read ``value`` and ``target`` with their event fields, which for log records are parsed from the request."""
    log_folders = set(store.family(logs_prefix)).intersection(folders)
    events = store.table.read(set(folders) - log_folders).select(
        "*", F.json_tuple("value", *_EVENT_COLUMNS).alias(*_EVENT_COLUMNS)
    )
    log_records = store.table.read(log_folders).withColumn(
        "request", F.get_json_object("value", "$.request")
    )
    valid_fields = [
        F.when(F.col("fault").isNull(), F.col(name)) for name in _EVENT_COLUMNS
    ]
    return events.union(
        parse_requests(log_records, _EVENT_COLUMNS).select(
            "value", "target", *valid_fields
        )
    )


def _with_documents_after(
    counts_before: DataFrame, store: IndexStore, prefixes: Collection[str]
) -> DataFrame:
    counts_after = store.counts(
        [folder for prefix in prefixes for folder in store.family(prefix)],
        "documents_after",
    )
    return counts_before.join(counts_after, "index_name", "left").fillna(
        {"documents_after": 0}
    )
