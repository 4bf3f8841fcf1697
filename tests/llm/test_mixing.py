"""Tests for source mixing: per-source targets against a Python reference, and sampling statistics."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hitloom.llm import queries
from hitloom.llm.mixing import mix_sources, weights_from_mapping
from tests.compare import sort_rows, collect_rows
from tests.llm.samples import (
    document,
    make_dataframe,
    edge_case_documents,
    generate_text,
    split_words,
)


def redistribute_quotas(sizes, weights):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_mix_meets_capped_targets_on_edge_cases(spark, odd_corpus):
    rows = queries.source_mix(spark, odd_corpus).collect()
    expected = [
        (doc_id, source, len(split_words(text)))
        for doc_id, text, _, source, _ in edge_case_documents()
    ]
    assert sort_rows((row.doc_id, row.source, row.size) for row in rows) == sort_rows(
        expected
    )

    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sorted_sources = [*sorted(filter(None, sizes)), None]
    targets = redistribute_quotas(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    assert (
        0 < sum(targets[source] == 3 * sizes[source] for source in sizes) < len(sizes)
    )
    for source, source_rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3
            for row in source_rows
        )
        assert {
            row.copies - int(targets[source] / sizes[source]) for row in source_rows
        } <= {0, 1}


def test_partial_epoch_sampling_is_quality_weighted_and_deterministic(spark):
    documents_df = make_dataframe(
        spark, [document(doc_id, "a b") for doc_id in range(6_000)]
    )
    mix_kwargs = {
        "weights": weights_from_mapping({"web": 1}),
        "budget_share": 1.1,
        "quality": 1 + 3 * (F.col("doc_id") % 2),
    }
    mixed_rows = collect_rows(
        mix_sources(documents_df, **mix_kwargs), "doc_id", "copies"
    )
    sample_counts = Counter(doc_id % 2 for doc_id, copies in mixed_rows if copies == 2)
    assert sample_counts.total() == 600
    assert 3 < sample_counts[1] / sample_counts[0] < 4.7
    assert (
        collect_rows(
            mix_sources(documents_df.repartition(7), **mix_kwargs), "doc_id", "copies"
        )
        == mixed_rows
    )


def test_samples_duplicate_rows_individually_and_excludes_unweighted_sources(spark):
    rows = [document(1, "a b c", source=None)] * 10 + [
        document(2, generate_text(2, 30)),
        document(3, "", source="blank"),
    ]
    mixed_df = mix_sources(
        make_dataframe(spark, rows),
        weights_from_mapping({None: 1.0, "blank": 9.0}),
        0.2,
        quality=F.lit(None),
    )
    assert Counter(collect_rows(mixed_df, "doc_id", "copies")) == {
        (1, 1): 4,
        (1, 0): 6,
        (2, 0): 1,
        (3, 0): 1,
    }


def test_budget_exceeding_all_caps_uses_max_epochs(spark):
    documents_df = make_dataframe(
        spark, [document(1, "a b"), document(2, "c", source="books")]
    )
    assert collect_rows(
        mix_sources(documents_df, weights_from_mapping({}, others=1), 50, 2), "taken"
    ) == [(2,), (4,)]
