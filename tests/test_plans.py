"""Physical plan tests for predicate pushdown, column pruning, repeated parsing and shuffles."""

import re
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hitloom import workspace
from hitloom.cli import REPORTS
from hitloom.operators.joins import lookup_join, salted_lookup_join
from hitloom.plans import queries
from tests.compare import collect_rows


@pytest.fixture
def plan_of(spark, data_root):
    return (
        lambda query: query(spark, str(data_root / "sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    ("query", "costly"),
    [
        (queries.access_log_structure, ["regexp_replace(", "gettimestamp("]),
        (queries.access_log_true_time, ["regexp_replace(", "gettimestamp("]),
        (queries.beacon_events, ["regexp_extract(", "UrlCodec.decode("]),
        (queries.event_message_decode, ["from_json("]),
        (queries.parsed_log_decode, ["from_json("]),
    ],
)
def test_parses_each_row_once_without_a_shuffle(plan_of, query, costly):
    plan = plan_of(query)
    assert [plan.count(call) for call in costly] == [1] * len(costly)
    assert "Exchange" not in plan


def test_sql_report_parses_each_line_once(plan_of):
    plan = plan_of(queries.sql_beacon_report)
    assert (plan.count("regexp_replace("), plan.count("regexp_extract(")) == (1, 1)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of, session_settings):
    session_settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = plan_of(queries.trending_pages)
    assert "EqualTo(evt,pv)" in plan
    assert "ReadSchema: struct<evt:string,app:string,ts:string,url:string>" in plan
    assert "payload" not in plan_of(queries.shard_idle_gaps)


@pytest.mark.parametrize(
    "query", [queries.top_routes_daily, queries.trending_pages, queries.top_entry_paths]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query))


def test_reports_avoid_cross_joins_and_python_udfs(plan_of):
    with ThreadPoolExecutor(max_workers=4) as pool:
        plans = dict(zip(REPORTS, pool.map(plan_of, REPORTS.values())))
    assert [
        name
        for name, plan in plans.items()
        if re.search("CartesianProduct|NestedLoop|EvalPython", plan)
    ] == []
    assert [name for name, plan in plans.items() if "InPandas" in plan] == []


def test_salted_lookup_join_distributes_skewed_key_without_aqe(spark, session_settings):
    session_settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 1000) AS key"
    )
    lookup_df = skewed_df.groupBy("key").count().where("key IS NULL OR key < 900")
    joined_df = salted_lookup_join(
        skewed_df, lookup_df, ["key"], "count", "left", rows_per_task=100
    )
    assert collect_rows(joined_df) == collect_rows(
        lookup_join(skewed_df, lookup_df, ["key"], "left")
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 5_000
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.new_scratch_path(configured_session, "step").startswith(
        "hdfs:///shared/step-"
    )
