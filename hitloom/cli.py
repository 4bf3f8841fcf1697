"""Run a streaming ingestion job, a batch job or a report from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hitloom.functions.clock import zone_of
from hitloom.jobs import batch, ingest, removal, takeover, upkeep
from hitloom.models import queries as models
from hitloom.plans import queries as reports
from hitloom.schemas import feed_schema
from hitloom.sinks import MessageSink
from hitloom.sinks.bulk import BulkClient
from hitloom.sinks.folder import MessageFolder
from hitloom.sinks.indices import IndexStore
from hitloom.sinks.kafka import KafkaSink
from hitloom.sinks.search import SearchSink
from hitloom.sinks.split import SplitSink
from hitloom.sources.files import read_lines, stream_lines
from hitloom.sources.kafka import KafkaSource
from hitloom.sources.tables import stream_parquet

_KAFKA = "kafka://"


class StreamingJob(NamedTuple):
    """A streaming job's start function, input message column and job-specific options."""

    start: Callable[..., StreamingQuery]
    column: str
    options: Sequence[str]


JOBS = {
    "index-access-logs": StreamingJob(
        ingest.index_access_logs, "log", ["prefix", "zone", "server_zone", "lenient"]
    ),
    "publish-events": StreamingJob(ingest.publish_events, "log", ["topic", "lenient"]),
    "index-events": StreamingJob(ingest.index_events, "payload", ["prefix", "zone"]),
    "index-page-views": StreamingJob(
        ingest.index_page_views, "payload", ["prefix", "zone", "delay", "max_ahead"]
    ),
    "index-logged-events": StreamingJob(
        ingest.index_logged_events, "payload", ["index"]
    ),
}
REPORTS = {
    name: function
    for module in (reports, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_OPTIONS = {
    "source": {
        "required": True,
        "help": "the files to read; a name that ends in .parquet is a table",
    },
    "destination": {"required": True, "help": "the folder to write to"},
    "store": {"required": True, "help": "the folder of an index store"},
    "rejects": {"required": True, "help": "the folder for input that can't be used"},
    "prefix": {"help": "what the names of the daily indices start with"},
    "prefixes": {
        "required": True,
        "nargs": "+",
        "help": "the families of daily indices",
    },
    "topic": {"help": "the topic to publish to"},
    "index": {"help": "the index to write to"},
    "zone": {
        "type": zone_of,
        "help": "the offset or named zone in which days are cut (default: +08:00)",
    },
    "server_zone": {
        "type": lambda text: None if text == "printed" else zone_of(text),
        "help": "the offset or named zone of the logged clocks, or 'printed' to trust each line (default: +08:00)",
    },
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the days that the source covers (default: all)",
    },
    "today": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the day from which ages count",
    },
    "max_age_days": {
        "required": True,
        "type": int,
        "help": "the age beyond which an index is dropped",
    },
    "visitors": {
        "required": True,
        "help": "a Parquet table with the uid of each visitor to erase",
    },
    "lenient": {
        "action": "store_true",
        "help": "also accept '-' as size, empty referers and forwarder chains",
    },
    "delay": {
        "type": int,
        "metavar": "MS",
        "help": "how long a minute stays open for late events (default: 5000)",
    },
    "max_ahead": {
        "type": int,
        "metavar": "MS",
        "help": "quarantine events dated more than this after their arrival",
    },
}


def _count_event_files(
    spark: SparkSession, source: str, destination: str, **options: object
) -> None:
    """Count page views per minute in JSON Lines event files and write the result as Parquet."""
    batch.count_event_files(spark, source, **options).write.parquet(destination)


def _make_backfill_runner(job: Callable[..., None]) -> Callable[..., None]:
    def run(
        spark: SparkSession,
        source: str,
        destination: str,
        rejects: str,
        **options: object,
    ) -> None:
        is_parquet = source.endswith(".parquet")
        lines = (
            spark.read.schema(feed_schema("log")).parquet(source)
            if is_parquet
            else read_lines(spark, source)
        )
        job(
            lines, IndexStore(spark, destination), IndexStore(spark, rejects), **options
        )

    run.__doc__ = job.__doc__
    return run


def _compact(spark: SparkSession, store: str, **options: object) -> None:
    """Compact indices into fewer files, deduplicating documents by msg_id."""
    upkeep.compact_indices(IndexStore(spark, store), **options)
    _list_unreferenced(spark, store)


def _drop_expired(spark: SparkSession, store: str, **options: object) -> None:
    """Drop daily indices older than the retention period."""
    removal.drop_expired_indices(IndexStore(spark, store), **options)
    _list_unreferenced(spark, store)


def _erase(spark: SparkSession, store: str, visitors: str) -> None:
    """Rewrite the event and log indices to remove the given visitors' documents."""
    removal.erase_visitors(IndexStore(spark, store), spark.read.parquet(visitors))
    _list_unreferenced(spark, store)


def _list_unreferenced(spark: SparkSession, store: str) -> None:
    """Print the folders that an index store no longer references, for manual deletion."""
    for folder in IndexStore(spark, store).table.unreferenced():
        print(f"{store}/{folder}")


_BACKFILL_OPTIONS = ["source", "destination", "rejects", "prefix", "zone", "days"]
BATCH_JOBS = {
    "structure-log-files": (
        batch.structure_log_files,
        ["source", "destination", "server_zone"],
    ),
    "extract-event-files": (batch.extract_event_files, ["source", "destination"]),
    "count-event-files": (_count_event_files, ["source", "destination", "zone"]),
    "backfill-access-logs": (
        _make_backfill_runner(batch.backfill_access_logs),
        [*_BACKFILL_OPTIONS, "server_zone"],
    ),
    "backfill-page-views": (
        _make_backfill_runner(batch.backfill_page_views),
        _BACKFILL_OPTIONS,
    ),
    "compact-indices": (_compact, ["store", "prefix"]),
    "drop-expired-indices": (
        _drop_expired,
        ["store", "prefixes", "today", "max_age_days"],
    ),
    "erase-visitors": (_erase, ["store", "visitors"]),
    "list-unreferenced": (_list_unreferenced, ["store"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command to completion."""
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("hitloom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"hitloom {args.command}").getOrCreate()

    def get_options(names: Sequence[str]) -> dict[str, object]:
        return {name: getattr(args, name) for name in names if name in args}

    if args.command == "report":
        REPORTS[args.name](spark, args.data).write.parquet(args.output)
    elif args.command in BATCH_JOBS:
        run, options = BATCH_JOBS[args.command]
        run(spark, **get_options(options))
    else:
        job = JOBS[args.command]
        source = open_source(spark, args, job.column)
        unprocessed = takeover.filter_after_offsets(
            source, args.start_positions, args.checkpoint
        )
        options = get_options([*job.options, "strict", "every"])
        job.start(
            unprocessed, open_sink(spark, args), args.checkpoint, **options
        ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per streaming or batch job and one for all reports."""
    parser = argparse.ArgumentParser(prog="hitloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, function: Callable, options: Sequence[str]
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=function.__doc__.partition("\n")[0].replace("``", "")
        )
        for option in options:
            command.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_OPTIONS[option],
            )
        return command

    for name, job in JOBS.items():
        _add_stream_arguments(add_command(name, job.start, job.options))
    for name, (run, options) in BATCH_JOBS.items():
        add_command(name, run, options)
    report = subparsers.add_parser(
        "report", help="Write a report or a model's result as Parquet."
    )
    report.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="one of: %(choices)s"
    )
    report.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    report.add_argument(
        "--output", required=True, help="a folder that doesn't exist yet"
    )
    return parser


def _add_stream_arguments(command: argparse.ArgumentParser) -> None:
    add = command.add_argument
    add(
        "--source",
        required=True,
        help="kafka://SERVERS/TOPIC, a table named *.parquet, or a folder of text files",
    )
    add(
        "--destination",
        required=True,
        help="kafka://SERVERS, search hosts as http(s) URLs with commas, or a folder",
    )
    add(
        "--checkpoint",
        required=True,
        help="the shared folder in which the job keeps its progress",
    )
    add(
        "--every",
        help="the interval between micro-batches, such as '1 minute' (default: work off the backlog)",
    )
    add(
        "--batch-limit",
        type=int,
        help="the most Kafka messages, or files, in one micro-batch",
    )
    add(
        "--starting-offsets",
        default="earliest",
        help="where a new job starts in Kafka: earliest, latest or JSON",
    )
    add(
        "--start-positions",
        type=json.loads,
        default={},
        help="JSON of the last msg_id that a new job skips, by shard",
    )
    add(
        "--rejects",
        help="a folder for the quarantine, which then stays out of the destination; implies --rewritable",
    )
    add(
        "--strict",
        action="store_true",
        help="fail on rejected input instead of quarantining it",
    )
    add(
        "--source-topic",
        help="read this topic from a source folder that another job publishes to",
    )
    add(
        "--rewritable",
        action="store_true",
        help="keep a destination folder as an index store, for later upkeep",
    )
    add("--group", help="the prefix of the Kafka consumer group")
    add(
        "--client-options",
        type=_json_file,
        default={},
        help="a JSON file of Kafka client settings, such as logins",
    )
    add("--username", help="the login for the search cluster")
    add(
        "--password-file",
        type=Path,
        help="a file with its password, which so stays out of process lists",
    )


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text("utf-8"))


def build_kafka_source(args: argparse.Namespace) -> KafkaSource:
    """Build a Kafka source from the ``--source`` URL and the consumer options."""
    url = urlsplit(args.source)
    return KafkaSource(
        url.netloc,
        url.path.strip("/"),
        args.group,
        args.starting_offsets,
        args.batch_limit,
        client_options=args.client_options,
    )


def open_source(
    spark: SparkSession, args: argparse.Namespace, column: str
) -> DataFrame:
    """Return a streaming DataFrame for ``--source``."""
    source = args.source
    if source.startswith(_KAFKA):
        return build_kafka_source(args).stream(spark, column)
    if args.source_topic:
        return MessageFolder(spark, source).stream(
            args.source_topic, column, args.batch_limit
        )
    if source.endswith(".parquet"):
        return stream_parquet(spark, source, feed_schema(column), args.batch_limit)
    return stream_lines(spark, source, column, args.batch_limit)


def open_sink(spark: SparkSession, args: argparse.Namespace) -> MessageSink:
    """Create the sink configured by ``--destination`` and ``--rejects``."""
    sink = _open_destination(spark, args)
    return SplitSink(sink, IndexStore(spark, args.rejects)) if args.rejects else sink


def _open_destination(spark: SparkSession, args: argparse.Namespace) -> MessageSink:
    destination = args.destination
    if destination.startswith(_KAFKA):
        return KafkaSink(urlsplit(destination).netloc, args.client_options)
    if destination.startswith(("http://", "https://")):
        password = (
            args.password_file.read_text().rstrip("\r\n") if args.password_file else ""
        )
        return SearchSink(BulkClient(destination.split(","), args.username, password))
    sink_class = IndexStore if args.rewritable or args.rejects else MessageFolder
    return sink_class(spark, destination)
