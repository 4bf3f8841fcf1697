"""Tests for the Bloom filter language model, using exact n-gram counts as the reference."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from hitloom.llm import queries
from hitloom.llm.bloom import Codebook, Filter
from hitloom.llm.language_model import LanguageModel
from hitloom.llm.ngrams import Smoothing
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    document,
    make_dataframe,
    edge_case_documents,
    generate_text,
    split_words,
)

END_TOKEN = ""


def tokenize(text):
    return [*split_words(text, lower=True), END_TOKEN]


def reference_scores(train_texts, eval_texts, order):
    def extract_ngrams(text):
        padded = [END_TOKEN, *tokenize(text)]
        ends = range(2, len(padded) + 1)
        return [
            [
                tuple(padded[end - length : end])
                for length in range(1, min(order, end) + 1)
            ]
            for end in ends
        ]

    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    normalizer = (
        sum(count + 0.5 for ngram, count in counts.items() if len(ngram) == 1) + 0.5
    )
    prior = Smoothing().prior_count
    backoff = Smoothing().backoff

    def estimate_probability(ngrams):
        prob = (counts[ngrams[0]] + 0.5) / normalizer
        for ngram in ngrams[1:]:
            prob = (1 - backoff) * (counts[ngram] + prior * prob) / (
                counts[ngram[:-1]] + prior
            ) + backoff * prob
        return prob

    return [
        sum(math.log10(estimate_probability(ngrams)) for ngrams in extract_ngrams(text))
        for text in eval_texts
    ]


def test_filter_never_underestimates_quantized_counts_and_has_low_error_rate():
    keys, unseen_keys = np.random.default_rng(7).integers(
        0, 2**64, (2, 50_000), np.uint64
    )
    counts = np.random.default_rng(8).zipf(1.7, len(keys))
    codebook = Codebook.with_base(1.5)
    quantized = codebook.estimates[
        np.searchsorted(codebook.floors, counts, side="right")
    ]
    assert np.abs(quantized / counts - 1).max() <= 0.25
    bloom_filter = Filter.build(keys, counts, codebook, bits_per_entry=12)
    assert (bloom_filter.counts(keys, codebook) >= quantized).all()
    assert (bloom_filter.counts(keys, codebook) > quantized).mean() < 0.015
    assert (bloom_filter.counts(unseen_keys, codebook) > 0).mean() < 0.015


def test_unigram_baseline_matches_reference_on_edge_cases(spark, odd_corpus):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    rows = [(doc_id, tokenize(text)) for doc_id, text, *_ in edge_case_documents()]
    counts = Counter(
        token for doc_id, tokens in rows if not is_held_out(doc_id) for token in tokens
    )
    normalizer = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.5) / normalizer) for token in tokens),)
        for doc_id, tokens in rows
    ]
    scores = collect_rows(queries.language_model_scores(spark, odd_corpus))
    assert_same_rows([row[:-1] for row in scores], expected)
    assert all(-math.inf < row[-1] < 0 for row in scores)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_oversized_filter_matches_exact_count_scores(spark, order):
    texts = [generate_text(i, 3 * i) for i in range(16)]
    documents_df = make_dataframe(
        spark, [document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    model = LanguageModel.train(
        documents_df.filter("doc_id < 12"), order, base=1.01, bits_per_entry=2_000
    )
    expected = reference_scores(texts[:12], texts, order)
    assert_same_rows(
        collect_rows(model.score(documents_df), "doc_id", "score"), enumerate(expected)
    )


def test_scores_are_unchanged_when_model_exceeds_broadcast_limits(spark):
    documents_df = make_dataframe(spark, edge_case_documents())
    model = LanguageModel.train(documents_df.filter("doc_id % 2 = 0"), order=3)
    broadcast_scores = collect_rows(model.score(documents_df))
    assert_same_rows(
        collect_rows(
            model.score(documents_df, max_broadcast_bytes=0, max_common_bytes=0)
        ),
        broadcast_scores,
    )
    assert_same_rows(
        collect_rows(model.score(documents_df, max_common_bytes=500)), broadcast_scores
    )


def test_word_order_affects_held_out_score_and_filter_grows_with_corpus(spark):
    rng = random.Random(9)
    phrases = [generate_text(seed, 6) for seed in range(60)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(301)]
    train_df = make_dataframe(
        spark, [document(doc_id, text) for doc_id, text in enumerate(texts[1:])]
    )
    model = LanguageModel.train(train_df)
    shuffled_text = " ".join(rng.sample(texts[0].split(), 120))
    original, shuffled = (
        model.score(
            make_dataframe(spark, [document(0, texts[0]), document(1, shuffled_text)])
        )
        .sort("doc_id")
        .collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        original.score
        > 0.7 * original.base_score
        > shuffled.base_score
        > shuffled.score
    )
    assert (
        model.filter_bytes()
        > 2 * LanguageModel.train(train_df.filter("doc_id < 20")).filter_bytes()
    )


def test_model_trained_on_empty_corpus_returns_zero_log_probability(spark):
    scores_df = LanguageModel.train(make_dataframe(spark, [])).score(
        make_dataframe(spark, [document(1, "a b")])
    )
    assert collect_rows(scores_df) == [(1, 3, 0, pytest.approx(0), pytest.approx(0))]
