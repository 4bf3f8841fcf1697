"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from hitloom.llm import queries
from hitloom.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    build_fingerprint_edges,
)
from tests.compare import sort_rows, collect_rows
from tests.llm.samples import (
    document,
    make_dataframe,
    edge_case_documents,
    generate_text,
    split_words,
    write_tables,
)


def reference_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def near_duplicate_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def test_groups_match_brute_force_on_edge_cases_and_transitive_near_duplicates(
    spark, tmp_path
):
    words = generate_text(50, 900).split()
    overlapping_rows = [
        document(200 - step, " ".join(words[2 * step : 2 * step + 700]).upper())
        for step in range(80)
    ]
    rows = (
        edge_case_documents()
        + overlapping_rows
        + [document(300, "a b"), document(301, "a b c d")]
    )
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    fingerprints = [value for _, value in doc_fingerprints]
    component_by_node = components(fingerprints, near_duplicate_pairs(fingerprints, 3))
    assert any(
        (left ^ right).bit_count() > 3
        for left, component in component_by_node.items()
        for right in component
    )

    def get_min_doc_id(component):
        return min(
            (
                doc_id
                for doc_id, value in doc_fingerprints
                if value in component and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(component_by_node[value]))
        for doc_id, value in doc_fingerprints
    ]
    assert collect_rows(
        queries.simhash_groups(spark, write_tables(tmp_path, rows))
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("distance", "key_bytes", "tile_size"),
    [(3, 4, 1024), (3, 1, 9), (3, 5, 4), (6, 4, 50), (0, 4, 9)],
)
def test_index_yields_same_connected_components_as_brute_force(
    spark, distance, key_bytes, tile_size
):
    rng, fingerprints = random.Random(10), set()
    for byte_indices in [
        *combinations(range(8), 3),
        *combinations(range(8), 4),
        *combinations(range(8), 6),
    ]:
        base_hash = rng.getrandbits(64)
        fingerprints |= {
            base_hash,
            base_hash ^ sum(1 << 8 * byte + rng.randrange(8) for byte in byte_indices),
        }
    fingerprints |= {base_hash ^ rng.getrandbits(18) for _ in range(150)}
    fingerprints = [value - 2**63 for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_rows(
        build_fingerprint_edges(fingerprints_df, distance, key_bytes, tile_size)
    )
    assert components(fingerprints, edges) == components(
        fingerprints, near_duplicate_pairs(fingerprints, distance)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    original = document(4, generate_text(1))
    null_id_row = document(None, generate_text(2))
    null_text_row = document(7, None)
    duplicates = [
        original,
        original,
        document(None, generate_text(1)),
        document(9, generate_text(1).upper()),
        document(8, " "),
        null_id_row,
    ]
    documents_df = make_dataframe(
        spark,
        [
            original,
            null_id_row,
            null_text_row,
            document(4, generate_text(3)),
            *duplicates,
        ],
    )
    deduplicated_df = drop_near_duplicates(
        documents_df, group_near_duplicates(documents_df)
    )
    assert collect_rows(deduplicated_df) == sort_rows(
        [original, null_id_row, null_text_row, document(4, generate_text(3))]
    )
