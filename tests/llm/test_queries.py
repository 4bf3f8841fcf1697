"""Tests shared by the corpus queries: output schemas, empty inputs, and which plans avoid Python UDFs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from hitloom.llm import queries

EXPECTED_SCHEMAS = {
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.secret_spans: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    queries.packed_sequences: (
        "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id:bigint,offset:bigint"
    ),
    queries.language_model_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.stored_tokens: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.quality_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean"
    ),
    queries.quality_sample: "doc_id:bigint,kept:boolean,log_weight:double,rank:bigint",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)
    assert result_df.schema.simpleString().startswith(
        f"struct<{EXPECTED_SCHEMAS[query]}"
    )
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.secret_spans, queries.quality_verdicts]
)
def test_physical_plans_have_no_python_udfs_or_cross_joins(
    spark, odd_corpus, monkeypatch, query
):
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    result_df = query(spark, odd_corpus)
    for df in [*written_dfs, result_df]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
