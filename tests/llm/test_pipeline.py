"""Per-stage and end-to-end tests for the corpus pipeline. The corrupted text and the credential are synthetic."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hitloom.llm import recipe
from hitloom.llm.corpus import DOCUMENT_COLUMNS, read
from hitloom.llm.tokenization import get_vocabulary_path
from tests.compare import collect_rows
from tests.llm.samples import (
    document,
    make_dataframe,
    edge_case_documents,
    generate_text,
    split_words,
    write_tables,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [document(i, generate_text(i), source="ab"[i % 2]) for i in range(60)]
    dirty_rows = [
        document(100, generate_text(100).replace(" ", "### "), source="a"),
        document(101, generate_text(0).upper(), source="a"),
        document(102, f"{generate_text(102)} password=3fa9c1e07b5d8246", source="a"),
    ]
    data_dir = write_tables(
        tmp_path, clean_rows + dirty_rows, [(doc_id, 1, 0) for doc_id in range(40)]
    )
    chunks = corpus_pipeline.run(spark, data_dir).collect()

    copies = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    assert copies[100] == copies[101] == 0
    assert {copies[doc_id] for doc_id in range(0, 60, 2)} == {1, 2}
    assert {copies[doc_id] for doc_id in range(1, 60, 2)} == {0, 1}
    assert sum(count for doc_id, count in copies.items() if doc_id % 2) == round(
        61 * 2 / 7
    )
    token_bytes = b"".join(
        ids
        for _, ids in sorted(
            {(chunk.start, chunk.ids) for chunk in chunks if chunk.doc_id == 102}
        )
    )
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    assert (
        tokenizer.decode(np.frombuffer(token_bytes, "<u4")[:-1].tolist())
        == f"{generate_text(102)} [SECRET]"
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_returns_subset_of_edge_case_rows_with_document_schema(
    spark, odd_corpus, stage
):
    documents_df = read(spark, odd_corpus, "documents")
    result_df = stage(spark, documents_df, odd_corpus)
    assert result_df.dtypes == documents_df.select(*DOCUMENT_COLUMNS).dtypes
    output_rows = set(collect_rows(result_df))
    assert len(output_rows) > 25 and output_rows <= set(edge_case_documents())


def test_quality_selection_without_labels_drops_only_blank_texts(spark, empty_corpus):
    selected_df = corpus_pipeline.select_by_quality(
        spark, make_dataframe(spark, edge_case_documents()), empty_corpus
    )
    assert Counter(collect_rows(selected_df)) == Counter(
        row for row in edge_case_documents() if split_words(row[1])
    )


def test_mix_stage_replicates_edge_case_rows_by_copy_count(spark, empty_corpus):
    documents_df = make_dataframe(spark, edge_case_documents())
    expected_counts = Counter()
    for doc_id, size, copies in collect_rows(
        recipe.mix(documents_df), "doc_id", "size", "copies"
    ):
        expected_counts[doc_id, size] += copies
    mixed_rows = collect_rows(
        corpus_pipeline.mix_to_weights(spark, documents_df, empty_corpus),
        "doc_id",
        "text",
    )
    assert (
        Counter((doc_id, len(split_words(text))) for doc_id, text in mixed_rows)
        == expected_counts
    )


def test_pipeline_handles_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    assert corpus_pipeline.run(spark, odd_corpus).count() > 100
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
