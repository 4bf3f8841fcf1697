"""Dataset fixtures for the corpus operator tests."""

import pytest

from tests.llm.samples import edge_case_documents, write_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a corpus of edge-case documents whose labels include nulls, duplicates and an unmatched ID."""
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(24)]
    edge_case_labels = [
        (3, 1, 0),
        (30, None, None),
        (31, 1, 1),
        (None, 1, 1),
        (999, 0, 1),
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        edge_case_documents(),
        labels + edge_case_labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a corpus of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty-corpus"))
