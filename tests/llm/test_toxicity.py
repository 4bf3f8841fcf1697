"""Tests for the positive-unlabelled toxicity classifier on held-out rows. The insults are synthetic."""

import random
import zlib

import pytest

from hitloom.llm import queries
from hitloom.llm.corpus import bounded_sample
from hitloom.llm.toxicity import ToxicityModel
from tests.compare import sort_rows, collect_rows
from tests.llm.samples import (
    document,
    make_dataframe,
    edge_case_documents,
    generate_text,
    write_tables,
)

INSULTS = ["grobnik", "Flurp!", "zazzle,", "SNARG", "blüx"]


def is_toxic(number):
    return number % 7 == 0


def is_held_out(number):
    return zlib.crc32(str(number).encode()) % 4 == 2


def corpus():
    def generate_insults(number):
        return " ".join(random.Random(number).choices(INSULTS, k=3 * is_toxic(number)))

    return [
        document(number, f"{generate_text(number, 60)} {generate_insults(number)}")
        for number in range(1_400)
    ]


def test_classifies_held_out_rows_without_label_leakage(spark, tmp_path_factory):
    def compute_scores(label_fn):
        labels = [(number, 1, int(label_fn(number))) for number in range(0, 1_400, 2)]
        return collect_rows(
            queries.toxicity_scores(
                spark, write_tables(tmp_path_factory.mktemp("toxic"), corpus(), labels)
            )
        )

    scores = compute_scores(is_toxic)
    assert all(
        held_out == is_held_out(doc_id) and 0 <= score <= 1
        for doc_id, held_out, score, _ in scores
    )
    assert [
        doc_id
        for doc_id, held_out, _, predicted in scores
        if held_out and predicted != is_toxic(doc_id)
    ] == []
    assert (
        compute_scores(lambda number: is_toxic(number) != is_held_out(number)) == scores
    )


def test_model_detects_insults_at_end_of_long_text(spark):
    unlabelled = make_dataframe(spark, corpus())
    model = ToxicityModel.train(
        unlabelled.filter("doc_id % 14 = 0"), unlabelled, prior=1 / 7
    )
    long_text = generate_text(1, 50_000)
    rows = [
        document(1, long_text),
        document(2, f"{long_text} snarg GROBNIK blüx"),
        document(3, None),
        document(4, ""),
    ]
    scores = dict(
        collect_rows(model.score(make_dataframe(spark, rows)), "doc_id", "score")
    )
    assert scores[2] > 0.9 and scores[1] < 0.1 and scores[3] == scores[4] < 0.1


def test_out_of_vocabulary_terms_contribute_to_score(spark):
    documents = make_dataframe(spark, corpus())
    train_df = documents.filter("doc_id < 1000")
    model = ToxicityModel.train(
        train_df.filter("doc_id % 14 = 0"), train_df, prior=1 / 7, max_terms=1
    )
    scores = collect_rows(
        model.score(documents.filter("doc_id >= 1000")), "doc_id", "score"
    )
    assert [
        doc_id for doc_id, score in scores if (score >= 0.3) != is_toxic(doc_id)
    ] == []


def test_heavily_duplicated_toxic_text_does_not_change_scores(spark, tmp_path_factory):
    toxic_text = " ".join(["grobnik", *(f"rant{number}" for number in range(600))])

    def compute_scores(num_copies):
        rows = corpus() + [
            document(2_000 + number, toxic_text) for number in range(num_copies)
        ]
        labels = [
            (doc_id, 1, int(text == toxic_text or is_toxic(doc_id)))
            for doc_id, text, *_ in rows[::2]
        ]
        scores_df = queries.toxicity_scores(
            spark, write_tables(tmp_path_factory.mktemp("copies"), rows, labels)
        )
        return collect_rows(
            scores_df.filter("held_out and doc_id < 1400"),
            "doc_id",
            "score",
            "predicted",
        )

    scores = compute_scores(700)
    assert [
        doc_id for doc_id, _, predicted in scores if predicted != is_toxic(doc_id)
    ] == []
    assert not is_held_out(2_000) and compute_scores(1) == scores


def test_training_uses_all_rows_of_large_table_regardless_of_ids(spark):
    def fit_coefficients(first_id):
        text_expr = "concat(conv(id % 499, 10, 36), ' w', id div 499, if(id % 7 = 0, ' grobnik', '')) as text"
        documents = spark.range(0, 210_000, 1, 2).selectExpr(
            f"id + {first_id} as doc_id", text_expr
        )
        model = ToxicityModel.train(
            documents.filter("text like '%grobnik'"), documents, prior=1 / 7
        )
        return [*model.weights, model.bias]

    baseline = fit_coefficients(0)
    assert max(baseline) > 1 and fit_coefficients(10**9) == baseline


def test_training_uses_all_positive_examples_regardless_of_label_count(
    spark, tmp_path, monkeypatch
):
    positive_ids = []
    original_train = ToxicityModel.train

    def spy_train(toxic, unlabelled, prior):
        positive_ids.extend(collect_rows(toxic, "doc_id"))
        return original_train(toxic.limit(0), unlabelled, prior)

    monkeypatch.setattr(ToxicityModel, "train", spy_train)
    queries.toxicity_scores(
        spark,
        write_tables(tmp_path, corpus(), [(number, 1, 1) for number in range(300_000)]),
    )
    assert positive_ids == sort_rows(
        (number,) for number in range(1_400) if not is_held_out(number)
    )


def test_score_equals_prior_without_positive_examples(spark):
    documents = make_dataframe(spark, [document(1, "a")])
    model = ToxicityModel.train(documents.limit(0), documents, prior=0.2)
    assert model.score(documents).first().score == pytest.approx(0.2)


def test_null_and_empty_examples_produce_no_terms(spark):
    documents = make_dataframe(spark, [document(1, None), document(2, "")])
    assert len(ToxicityModel.train(documents, documents, prior=0.2).terms) == 0


def test_scores_every_edge_case_row(spark, odd_corpus):
    rows = queries.toxicity_scores(spark, odd_corpus).collect()
    assert sort_rows(row[:1] for row in rows) == sort_rows(
        row[:1] for row in edge_case_documents()
    )
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.3)
        and row.held_out is not None
        for row in rows
    )


def test_bounded_sample_respects_limit_and_is_deterministic(spark):
    sample = collect_rows(bounded_sample(spark.range(5_000), 500, "id"))
    assert 400 < len(sample) <= 500
    assert (
        collect_rows(bounded_sample(spark.range(0, 5_000, 1, 3), 500, "id")) == sample
    )
