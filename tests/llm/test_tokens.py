"""Tests for tokenization, packing and the token store, using exact round trips against the reference tokenizer."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from hitloom.llm import queries
from hitloom.llm.packing import pack_sequences
from hitloom.llm.perfect_hash import assign_buckets, find_pilots, compute_slots
from hitloom.llm.token_files import TokenFiles
from hitloom.llm.token_store import TokenStore
from hitloom.llm.tokenization import Encoder, get_vocabulary_path
from tests.compare import sort_rows, collect_rows
from tests.llm.samples import (
    document,
    make_dataframe,
    edge_case_documents,
    generate_text,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


def reference_token_ids(name, texts, special_as_text=False):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer.encode_special_tokens = special_as_text
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_per_word_encoding_matches_full_text_encoding(spark, name, special_as_text):
    rng = random.Random(6)
    marks_and_spaces = "\u0301\u0338\u00a0\u0085\u1680\u2003\u3000\x1c\x00\x7f"
    parts = [
        *"aZs    \n\t\r'.,;!)<|>09é中😀Σİ",
        *marks_and_spaces,
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(20_000)]
    encoder = Encoder(spark, get_vocabulary_path(name), 1, special_as_text)
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert encoder._by_word
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(name, texts, special_as_text)


def test_encodes_full_text_when_tokenizer_merges_across_words(spark, tmp_path):
    vocabulary = {"?": 0, "end": 1, "e": 2, ".": 3, "e.": 4}
    Tokenizer(models.BPE(vocabulary, [("e", ".")], unk_token="?")).save(
        str(tmp_path / "tiny.json")
    )
    ids, offsets = Encoder(spark, str(tmp_path / "tiny.json"), 1).encode(
        pa.array(["ee.", "", "."])
    )
    assert (ids.tolist(), offsets.tolist()) == ([2, 4, 1, 1, 3, 1], [0, 3, 4, 6])


def test_splits_edge_case_documents_into_power_of_two_chunks(spark, odd_corpus):
    expected, rows = [], edge_case_documents()
    for row, ids in zip(rows, reference_token_ids(BYTES, [row[1] for row in rows])):
        start = 0
        while start < len(ids):
            length = min(2048, 1 << (len(ids) - start).bit_length() - 1)
            expected.append(
                (row[0], start, length, checksum(ids[start : start + length]), len(ids))
            )
            start += length
    chunks = queries.packed_sequences(spark, odd_corpus).collect()
    assert sort_rows(tuple(chunk[:5]) for chunk in chunks) == sort_rows(expected)
    assert sorted((chunk.sequence_id, chunk.offset) for chunk in chunks) == [
        (n, 0) for n in range(len(expected))
    ]


def test_packed_sequences_round_trip_and_fill_batches_per_length_bucket(spark):
    texts = [generate_text(doc_id, doc_id) for doc_id in range(90)]
    documents = make_dataframe(
        spark, [document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    chunks = pack_sequences(
        documents,
        Encoder(spark, get_vocabulary_path(BYTES), 1),
        max_length=16,
        batch_tokens=64,
    ).collect()
    reconstructed_ids = [[] for _ in texts]
    for chunk in sorted(chunks):
        reconstructed_ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert reconstructed_ids == reference_token_ids(BYTES, texts)
    batch_keys = [
        (-chunk.length, chunk.batch)
        for chunk in sorted(chunks, key=lambda chunk: chunk.sequence_id)
    ]
    assert batch_keys == sorted(batch_keys)
    assert len({chunk.sequence_id for chunk in chunks}) == len(chunks)
    sizes = Counter(batch_keys)
    assert all(
        size * -length == 64
        for (length, batch), size in sizes.items()
        if (length, batch + 1) in sizes
    )


def test_packing_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(
            make_dataframe(spark, []),
            Encoder(spark, get_vocabulary_path(BYTES), 1),
            max_length=1000,
        )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 100_000])
def test_hash_is_perfect_and_minimal(size):
    first_hashes, second_hashes = np.random.default_rng(size).integers(
        0, 2**64, (2, size), np.uint64
    )
    slots = compute_slots(
        first_hashes,
        second_hashes,
        find_pilots(first_hashes, second_hashes)[assign_buckets(first_hashes, size)],
        size,
    )
    assert sorted(slots) == list(range(size))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.ones(2, np.uint64), np.ones(2, np.uint64))


def test_edge_case_documents_are_stored_contiguously_in_id_order(spark, odd_corpus):
    rows = edge_case_documents()
    expected = [
        (row[0], len(ids), checksum(ids))
        for row, ids in zip(rows, reference_token_ids(WORDS, [r[1] for r in rows]))
    ]
    stored = queries.stored_tokens(spark, odd_corpus).orderBy("start").collect()
    assert sort_rows(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in stored
    ) == sort_rows(expected)
    assert [row.start for row in stored] == np.cumsum(
        [0, *(row.n_tokens for row in stored[:-1])]
    ).tolist()
    assert [row.doc_id for row in stored] == [None] * 3 + sorted(
        row[0] for row in rows if row[0] is not None
    )


def test_lookup_returns_token_ids_across_shards_and_none_for_unknown_keys(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    texts = [generate_text(n, 9) for n in range(200)]
    path = str(tmp_path / "a store")
    documents = make_dataframe(
        spark,
        [document(3 * n, text) for n, text in enumerate(texts)]
        + [document(0, texts[0])] * 100,
    )
    encoder = Encoder(spark, get_vocabulary_path(WORDS), 1)
    ids = reference_token_ids(WORDS, texts)
    store = TokenStore.write(documents, path, encoder, keys_per_part=20)

    shards = sorted(Path(path, "ids").iterdir())
    assert len(shards) > 3 and store.files.parts == 15
    assert np.concatenate(
        [np.fromfile(shard, "<u2") for shard in shards]
    ).tolist() == sum(ids, ids[0] * 100)
    files = TokenFiles.open(path)
    assert [files.get(3 * n).tolist() for n in range(200)] == ids
    assert files.get(0, occurrence=100).tolist() == ids[0]
    assert all(
        files.get(*key) is None
        for key in [(0, 101), (None,), *((3 * n + 1,) for n in range(200))]
    )
    keys_df = spark.createDataFrame(
        [(3, 0), (3, 0), (4, 0), (30, 0)], "doc_id int, occurrence int"
    )
    expected = [(3 * n, np.array(ids[n], "<u4").tobytes()) for n in (1, 1, 10)]
    assert collect_rows(
        TokenStore(spark, path).fetch(keys_df), "doc_id", "ids"
    ) == sort_rows(expected)
    with pytest.raises(FileExistsError):
        TokenStore.write(documents, path, encoder)


def test_large_token_ids_are_stored_as_uint32(spark, tmp_path):
    encoder = Encoder(spark, get_vocabulary_path(WORDS), 70_000)
    assert TokenStore.write(
        make_dataframe(spark, [document(1, "")]), str(tmp_path), encoder
    ).files.get(1).tolist() == [70_000]


def test_failed_write_leaves_no_partial_shard_and_can_be_retried(tmp_path):
    files = TokenFiles(str(tmp_path), "<u2", 1)
    with pytest.raises(InterruptedError), files.writer("ids", 0) as shard:
        shard.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.glob("ids/0*"))
    with files.writer("ids", 0) as shard:
        shard.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("ids/0*")] == [b"whole"]
