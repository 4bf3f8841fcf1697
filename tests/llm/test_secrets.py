"""Tests for secret scanning against a Python reference. All credentials are fake."""

import base64
import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hitloom.llm import queries
from hitloom.llm.secrets import (
    ALLOWLIST_PATTERNS,
    CHARACTER_CLASSES,
    SecretScanner,
    max_window_entropy,
)
from tests.compare import sort_rows, collect_rows
from tests.llm.samples import (
    document,
    make_dataframe,
    edge_case_documents,
    write_tables,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_KEY = "q7Zr2LmX9vKt4NbW1cYh8JdP5sGf"
HEX = "3fa9c1e07b5d82461f9e"


def reference_entropy(value, window_size):
    window_counts = (
        Counter(value[start : start + window_size]).values()
        for start in range(len(value) - window_size + 1)
    )
    return round(
        max(
            -sum(n / window_size * math.log2(n / window_size) for n in counts)
            for counts in window_counts
        ),
        9,
    )


def reference_row(doc_id, text):
    pattern_matches = {
        "assign": [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(match[2]) >= 12
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 18
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 16
        ],
    }
    entropy_matches = {
        char_class.kind: [
            match
            for match in re.finditer(
                f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text
            )
            if reference_entropy(match[0], char_class.window) >= char_class.min_entropy
            and not re.fullmatch("|".join(ALLOWLIST_PATTERNS), match[0])
        ]
        for char_class in CHARACTER_CLASSES
    }

    def format_spans(matches):
        spans = sorted(
            ((kind, *match.span()) for kind in matches for match in matches[kind]),
            key=lambda span: span[1],
        )
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    digest = hashlib.sha256(format_spans(pattern_matches).encode()).hexdigest()
    return (
        doc_id,
        *map(len, pattern_matches.values()),
        digest,
        format_spans(pattern_matches | entropy_matches),
    )


def test_spans_match_reference_on_edge_cases_and_fuzzed_text(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        *"""  ::=="'\n😀é""",
        *"token PassWord api_key APIKEY ſecret secret AKIA QX7PL2MZ9WRT4K 0a1b2c3d".split(),
    ]
    fuzzed_texts = [
        "".join(rng.choices([*fragments, HEX, RANDOM_KEY], k=rng.randint(1, 25)))
        for _ in range(600)
    ]
    boundary_texts = [
        "token=secret: abcdefghijklmnop",
        "token=abcdefghijk",
        "token=abcdefghijkl",
        "a" * 15,
        "a" * 16,
    ]
    rows = edge_case_documents() + [
        document(100 + i, text) for i, text in enumerate(fuzzed_texts + boundary_texts)
    ]
    expected = [reference_row(doc_id, text or "") for doc_id, text, *_ in rows]
    assert all(sum(row[column] for row in expected) > 10 for column in (1, 2, 3))
    assert collect_rows(
        queries.secret_spans(spark, write_tables(tmp_path, rows))
    ) == sort_rows(expected)


def test_incremental_window_entropy_matches_brute_force(spark):
    rng = random.Random(5)
    values = [
        "".join(
            rng.choices(string.hexdigits[: rng.randint(1, 22)], k=rng.randint(8, 90))
        )
        for _ in range(200)
    ]
    df = spark.createDataFrame([(value,) for value in values], "value string")
    for value, entropy in df.select(
        "value", max_window_entropy(F.col("value"), string.hexdigits, 8)
    ).collect():
        assert entropy == pytest.approx(reference_entropy(value, 8))


def test_entropy_scan_detects_padded_key_and_skips_allowlisted_strings(spark):
    benign_texts = [
        "thequickbrownfoxjumpsoverlazydogs",
        "QuickBrownFoxJumpsOverLazyDog",
        "docs/quick-brown/v2/fox_jumps-lazy/2024",
        "3fa9c1e0-7b5d-8246-1f9e-c0b7a5d38e62",
        f"EXAMPLE{RANDOM_KEY}",
    ]
    texts = [*benign_texts, f"{'A' * 200}{RANDOM_KEY}{'A' * 200}", f"test_{RANDOM_KEY}"]
    documents_df = make_dataframe(
        spark, [document(doc_id, text) for doc_id, text in enumerate(texts)]
    )

    def get_flagged_ids(allowlist):
        return [
            row[0]
            for row in collect_rows(
                SecretScanner(allowed=allowlist)
                .scan(documents_df)
                .filter("size(spans) > 0")
            )
        ]

    assert get_flagged_ids(ALLOWLIST_PATTERNS) == [5, 6]
    assert get_flagged_ids([*ALLOWLIST_PATTERNS, "test_.*"]) == [5]
    assert set(get_flagged_ids([])) >= {0, 1, 2, 4, 5, 6}


def test_redacts_short_base64_keys_and_lowercase_keys(spark):
    # These keys are randomly generated, not real credentials.
    rng = random.Random(6)
    alphabet = string.ascii_lowercase + string.digits
    keys = [
        ("base64", base64.b64encode(rng.randbytes(16)).decode()) for _ in range(300)
    ]
    keys += [
        (f"lower {length}", "".join(rng.choices(alphabet, k=length)))
        for length in (24, 32, 40)
        for _ in range(300)
    ]
    rows = [
        document(doc_id, f"use {key} here", source=key_format)
        for doc_id, (key_format, key) in enumerate(keys)
    ]
    redacted_rows = collect_rows(
        SecretScanner().redact(make_dataframe(spark, rows), mask="#"), "source", "text"
    )
    redacted_counts = Counter(
        key_format
        for key_format, text in redacted_rows
        if text in ("use # here", "use #== here")
    )
    assert len(redacted_counts) == 4 and min(redacted_counts.values()) >= 0.95 * 300


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    rows = [
        document(100, f'😀 token = "{HEX}" é {RANDOM_KEY}'),
        (101, HEX, None, None, None),
    ]
    redacted_rows = [
        document(100, '😀 [SECRET]" é [SECRET]'),
        document(101, "[SECRET]", None, None),
    ]
    clean_rows = edge_case_documents()
    assert collect_rows(
        SecretScanner().redact(make_dataframe(spark, rows + clean_rows))
    ) == sort_rows(redacted_rows + clean_rows)


def test_redacts_all_secrets_in_long_text(spark):
    redacted_df = SecretScanner().redact(
        make_dataframe(spark, [document(1, f"é {HEX[:16]}\n" * 30_000)]), mask="#"
    )
    assert redacted_df.first().text == "é #\n" * 30_000
