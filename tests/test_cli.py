"""Tests that the CLI wires sources, jobs and sinks together. Hosts and credentials are fake."""

from hitloom import cli
from hitloom.schemas import ACCESS_DOCUMENT, EVENT_DOCUMENT
from hitloom.sinks.folder import MessageFolder
from hitloom.sinks.indices import IndexStore
from hitloom.sinks.kafka import KafkaSink
from tests.compare import collect_rows
from tests.samples import LINE, NOON, as_payload, event, message, write_tables


def run(command):
    cli.main(command.split())


def test_log_events_are_published_and_indexed_via_file_backed_topic(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "access.log").write_text(
        LINE.replace("evt=pv", f"evt=pv&ts={NOON}")
    )
    run(
        f"publish-events --source {tmp_path}/logs --destination {tmp_path}/topics "
        f"--checkpoint {tmp_path}/a --topic hits"
    )
    run(
        f"index-events --source {tmp_path}/topics --source-topic hits --destination {tmp_path}/indices --rewritable "
        f"--checkpoint {tmp_path}/b --prefix site --zone=-05:00"
    )
    stored = IndexStore(spark, f"{tmp_path}/indices").documents("site", EVENT_DOCUMENT)
    assert collect_rows(stored, "index_name", "ts") == [("site-2024-02-29", NOON)]


def test_reads_table_source_using_logged_utc_offsets(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, access_lines=[message(log=LINE.replace("+0800", "-0500"))]
    )
    run(
        f"index-access-logs --source {data_dir}/access_lines.parquet --destination {data_dir}/out "
        f"--checkpoint {data_dir}/a --server-zone printed"
    )
    stored = MessageFolder(spark, f"{data_dir}/out").documents(
        "access-log", ACCESS_DOCUMENT
    )
    assert collect_rows(stored, "index_name") == [("access-log-2021-03-26",)]


def test_report_is_written_as_parquet(spark, tmp_path):
    run(
        f"report daily_visitors --data {write_tables(tmp_path, tracked_events=[event(0)])} --output {tmp_path}/out"
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out"), "app", "visitors") == [
        ("shop", 1)
    ]


def test_builds_sinks_for_remote_destinations(spark, tmp_path):
    def build_sink(options):
        return cli.open_sink(
            spark,
            cli.build_parser().parse_args(
                f"index-events --source s --checkpoint c {options}".split()
            ),
        )

    assert build_sink("--destination kafka://a:9092,b:9092") == KafkaSink(
        "a:9092,b:9092"
    )
    (tmp_path / "secret").write_text("made-up\n")
    client = build_sink(
        f"--destination https://a.invalid,https://b.invalid --username me --password-file {tmp_path}/secret"
    ).client
    assert (client.hosts, client.username, client.password) == (
        ["https://a.invalid", "https://b.invalid"],
        "me",
        "made-up",
    )


def test_kafka_source_applies_starting_offsets_batch_limit_and_client_options(tmp_path):
    (tmp_path / "client.json").write_text('{"security.protocol": "SSL"}')
    command = (
        "index-events --source kafka://a:9092/hits --destination d --checkpoint c "
        f"--starting-offsets latest --batch-limit 500 --client-options {tmp_path}/client.json"
    )
    options = cli.build_kafka_source(
        cli.build_parser().parse_args(command.split())
    ).options()
    expected = {
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "kafka.security.protocol": "SSL",
    }
    assert expected.items() <= options.items()


def test_resumes_after_start_positions_and_writes_rejects_separately(spark, tmp_path):
    skipped = as_payload(event(0))
    indexed = as_payload(event(1))
    data_dir = write_tables(
        tmp_path, event_messages=[skipped, indexed, message(payload="{")]
    )
    run(
        f"index-events --source {data_dir}/event_messages.parquet --destination {data_dir}/out --rejects {data_dir}/bad "
        f'--checkpoint {data_dir}/a --batch-limit 1 --start-positions {{"0":{skipped["msg_id"]}}}'
    )
    assert collect_rows(
        IndexStore(spark, f"{data_dir}/out").documents("", EVENT_DOCUMENT), "msg_id"
    ) == [(indexed["msg_id"],)]
    assert collect_rows(
        IndexStore(spark, f"{data_dir}/bad").quarantined("events"), "text"
    ) == [("{",)]


def test_batch_pipeline_converts_log_files_to_counts(spark, tmp_path):
    (tmp_path / "access.log").write_text(LINE.replace("evt=pv", f"evt=pv&ts={NOON}"))
    run(
        f"structure-log-files --source {tmp_path}/access.log --destination {tmp_path}/a"
    )
    run(
        f"extract-event-files --source {tmp_path}/a/target=logs --destination {tmp_path}/b"
    )
    run(
        f"count-event-files --source {tmp_path}/b/target=events --destination {tmp_path}/c"
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/c"), "ts", "count") == [
        (NOON, 1)
    ]


def test_backfill_and_maintenance_commands(spark, tmp_path, capsys):
    lines = [
        message(log=LINE.replace("evt=pv", f"evt=pv&ts={NOON}&uid={uid}"))
        for uid in ("ann", "bo")
    ]
    data_dir = write_tables(tmp_path, access_lines=lines, tracked_events=[event(0)])
    store = IndexStore(spark, f"{data_dir}/out")
    path_args = f"--source {data_dir}/access_lines.parquet --destination {data_dir}/out --rejects {data_dir}/bad"
    run(
        f"backfill-access-logs {path_args} --server-zone +08:00 --zone Pacific/Honolulu"
    )
    run(f"backfill-page-views {path_args} --days 2024-03-01")
    assert store.table.manifest().partitions() == {
        "access-log-2021-03-24",
        "page-views-2024-03-01",
    }
    run(f"compact-indices --store {data_dir}/out")
    run(
        f"erase-visitors --store {data_dir}/out --visitors {data_dir}/tracked_events.parquet"
    )
    run(
        f"drop-expired-indices --store {data_dir}/out --prefixes page-views --today 2024-03-09 --max-age-days 7"
    )
    assert collect_rows(store.documents("", ACCESS_DOCUMENT), "msg_id") == [
        (lines[1]["msg_id"],)
    ]
    assert (
        len(set(capsys.readouterr().out.split()))
        == len(store.table.unreferenced())
        == 3
    )
