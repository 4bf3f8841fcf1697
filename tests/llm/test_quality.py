"""Tests for quality rules and importance resampling. The low-quality texts are deliberately corrupted."""

import random
from collections import Counter

import numpy as np
import pytest

from hitloom.llm import queries
from hitloom.llm.importance import fit_log_ratios, resample
from hitloom.llm.quality_rules import apply_quality_rules
from tests.compare import sort_rows, collect_rows
from tests.llm.samples import (
    document,
    make_dataframe,
    edge_case_documents,
    generate_text,
    split_words,
    write_tables,
)


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_metrics_match_reference(spark, tmp_path):
    rng = random.Random(11)
    texts = [
        "".join(rng.choices("aab#|😀   \n\n\r ", k=rng.randint(0, 300)))
        for _ in range(300)
    ]
    vocab = [f"w{i}" for i in range(300_000)]
    # The first text has enough trigrams to cause 32-bit hash collisions. The rest are boundary cases for the base rules.
    texts += [
        " ".join(words)
        for words in (vocab, vocab[:49], vocab[:50], vocab[:45] + vocab[:15])
    ]
    rows = edge_case_documents() + [
        document(100 + i, text) for i, text in enumerate(texts)
    ]
    results = queries.quality_verdicts(spark, write_tables(tmp_path, rows)).collect()
    assert sort_rows(tuple(row[:7]) for row in results) == sort_rows(
        reference_metrics(row[0], row[1] or "") for row in rows
    )
    assert all(
        row.kept == (not row.base_failed and not row.failed_rules) for row in results
    )


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    def generate_code_text(seed):
        return generate_text(seed).replace(" ", "& ")

    def generate_long_word_text(seed):
        return generate_text(
            seed, syllables="schaft keiten ungens heitlich verbindung lichkeit"
        )

    baseline_rows = [document(i, generate_text(i)) for i in range(400)]
    baseline_rows += [
        document(1000 + i, generate_code_text(i), source=None) for i in range(60)
    ]
    baseline_rows += [
        document(2000 + i, generate_long_word_text(i), "de") for i in range(60)
    ]
    candidate_rows = [
        document(-1, generate_code_text(-1)),
        document(-2, generate_long_word_text(-2)),
        document(-3, generate_text(-3), "de"),
        document(-4, generate_long_word_text(-4), "de", "small"),
        document(-5, generate_text(-5), "de", "small"),
        document(-6, generate_text(-6).upper(), "rare"),
        document(-7, generate_text(-7), "rare"),
    ]
    rejected_df = apply_quality_rules(
        make_dataframe(spark, baseline_rows + candidate_rows)
    ).filter("not kept")
    expected = {
        -1: ["symbols"],
        -2: ["word_length"],
        -3: ["word_length"],
        -5: ["word_length"],
        -6: ["capitals"],
    }
    assert dict(collect_rows(rejected_df, "doc_id", "failed_rules")) == expected


def test_resampling_keeps_unlabelled_prose_and_rejects_corrupted_text(spark, tmp_path):
    def repeat_words(text):
        return " ".join(word for word in text.split()[:6] for _ in range(20))

    corruptions = [
        lambda text: text.replace(" ", "### "),
        lambda text: text.replace(" ", " | "),
        repeat_words,
    ]
    clean_rows = [document(i, generate_text(i, 10 + i)) for i in range(300)]
    corrupted_rows = [
        document(1000 + i, corruptions[i % 3](generate_text(i))) for i in range(60)
    ]
    corrupted_rows.append(
        document(
            2000, f"{generate_text(1, 300)} {corruptions[0](generate_text(2, 3_000))}"
        )
    )
    labels = [(doc_id, 1, 0) for doc_id in range(0, 300, 3)] + [(1000, 0, 0)]
    sample_df = queries.quality_sample(
        spark, write_tables(tmp_path, clean_rows + corrupted_rows, labels)
    )
    assert sorted(row.doc_id for row in sample_df.filter("kept").collect()) == list(
        range(300)
    )


def test_top_k_sampling_is_weighted_and_deterministic_per_seed(spark):
    documents_df = make_dataframe(
        spark,
        [document(doc_id, "a b" if doc_id % 2 else "a") for doc_id in range(8_000)],
    )
    log_ratios = np.array([np.log(2)])
    sampled_rows = collect_rows(
        resample(documents_df, log_ratios, k=500).filter("kept"), "doc_id"
    )
    sample_counts = Counter(doc_id % 2 for (doc_id,) in sampled_rows)
    assert sample_counts.total() == 500
    assert 3 < sample_counts[1] / sample_counts[0] < 5
    assert (
        collect_rows(
            resample(documents_df.repartition(5), log_ratios, k=500).filter("kept"),
            "doc_id",
        )
        == sampled_rows
    )
    assert (
        collect_rows(
            resample(documents_df, log_ratios, k=500, seed=1).filter("kept"), "doc_id"
        )
        != sampled_rows
    )


def test_log_ratios_are_zero_when_target_is_empty_or_equals_corpus(spark):
    documents_df = make_dataframe(spark, edge_case_documents())
    assert fit_log_ratios(documents_df, documents_df.limit(0)) == pytest.approx(0)
    assert fit_log_ratios(documents_df, documents_df) == pytest.approx(0)


def test_ranks_all_edge_case_rows_with_blank_texts_last(spark, odd_corpus):
    ranked_rows = queries.quality_sample(spark, odd_corpus).orderBy("rank").collect()
    assert sort_rows(row[:1] for row in ranked_rows) == sort_rows(
        row[:1] for row in edge_case_documents()
    )
    assert [row.rank for row in ranked_rows] == list(range(1, len(ranked_rows) + 1))
    assert [tuple(row[:3]) for row in ranked_rows[-4:]] == [
        (doc_id, False, None) for doc_id in (None, 30, 31, 32)
    ]
