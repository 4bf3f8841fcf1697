"""Executor-side helpers for the language model: hash, count and score the n-grams in a chunk of texts."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hitloom.llm.batches import (
    Tokens,
    sizes_to_offsets,
    to_binary_array,
    lots,
    rehash_keys,
    split_words,
    sum_segments,
)
from hitloom.llm.bloom import assign_shards

# Number of keys a task sorts at a time; also the upper bound on the average number of keys per shard.
KEY_BATCH_SIZE = 1 << 22


@dataclass(frozen=True)
class Smoothing:
    """Parameters for two-stage smoothing (Zhai and Lafferty, 2002), which only requires n-gram counts.

    The next lower order acts as a prior worth ``prior_count`` observations, and is then interpolated
    with a fixed ``backoff`` weight. Bigrams back off to unigrams with add-0.5 smoothing.
    """

    prior_count: float = 100.0
    backoff: float = 0.25


def tokenize_with_eos(texts: pa.Array) -> Tokens:
    """Split each text into words and append an EOS token, represented by the empty string."""
    words = split_words(texts)
    vocabulary = pa.concat_arrays([words.distinct, pa.array([b""])])
    codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
    return Tokens(vocabulary, codes, words.bounds + np.arange(len(words.bounds)))


def compute_ngram_keys(tokens: Tokens, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash keys of the n-grams ending at each token, and a mask of those contained in their text.

    Both arrays have shape ``(order, num_tokens)``. The previous text's EOS token also serves as the
    current text's BOS token, so an n-gram may start with it.
    """
    keys = np.empty((order, len(tokens.codes)), np.uint64)
    keys[0] = tokens.hashes()[tokens.codes]
    for length in range(1, order):
        keys[length] = rehash_keys(keys[0], np.roll(keys[length - 1], 1))
    positions = np.arange(len(tokens.codes)) - tokens.bounds[tokens.owners()]
    return keys, positions + 1 >= np.arange(order)[:, None]


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield rows of ``word`` and ``count`` for each chunk of texts."""
    for chunk in lots(batches):
        tokens = tokenize_with_eos(chunk["text"])
        yield pa.record_batch(
            {"word": tokens.distinct, "count": np.bincount(tokens.codes)}
        )


def count_keys(
    order: int, num_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packed distinct ``keys`` and their ``counts`` per ``shard``, flushing every few million n-grams."""

    def flush_buffer() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        buffer.clear()
        return pack_by_group(
            "shard",
            assign_shards(keys, num_shards),
            keys=keys,
            counts=counts.astype(np.uint32),
        )

    buffer: list[np.ndarray] = []
    for chunk in lots(batches):
        keys, is_within_text = compute_ngram_keys(
            tokenize_with_eos(chunk["text"]), order
        )
        buffer.append(keys[is_within_text])
        if sum(map(len, buffer)) >= KEY_BATCH_SIZE:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def pack_by_group(
    group_column: str, group_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per group, with each column's values packed into bytes. ``group_ids`` must be sorted."""
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    packed = {
        column: to_binary_array(values, np.append(starts, len(group_ids)))
        for column, values in columns.items()
    }
    return pa.record_batch({group_column: group_ids[starts], **packed})


def compute_log_probabilities(
    tokens: Tokens,
    order: int,
    get_counts: Callable[[np.ndarray], np.ndarray],
    unigram_mass: float,
    smoothing: Smoothing,
) -> np.ndarray:
    """Return each text's log10 probability, using ``get_counts`` to look up distinct keys in the Bloom filter."""
    keys, is_within_text = compute_ngram_keys(tokens, order)
    encoded_keys = pa.array(keys.ravel()).dictionary_encode()
    counts = get_counts(encoded_keys.dictionary.to_numpy())[
        encoded_keys.indices.to_numpy()
    ].reshape(keys.shape)
    probs = np.minimum((counts[0] + 0.5) / unigram_mass, 1.0)
    for length in range(1, order):
        context_counts = np.roll(counts[length - 1], 1)
        # An n-gram can't be more frequent than its prefix or suffix; clamping corrects many Bloom filter overcounts.
        counts[length] = np.minimum(
            counts[length], np.minimum(context_counts, counts[length - 1])
        )
        posterior = (counts[length] + smoothing.prior_count * probs) / (
            context_counts + smoothing.prior_count
        )
        probs = np.where(
            is_within_text[length],
            posterior + smoothing.backoff * (probs - posterior),
            probs,
        )
    return sum_segments(np.log10(probs), tokens.bounds)


def sum_common_word_log_counts(
    tokens: Tokens, common_words: pa.Table
) -> dict[str, pa.Array | np.ndarray]:
    """Return each text's token count, sum of ``log10(count + 0.5)`` over common words, and remaining words.

    ``common_words`` must have ``word``, ``count`` and ``hash`` columns and be sorted by ``hash``.
    """
    indices = np.searchsorted(
        common_words["hash"].to_numpy(), tokens.hashes().view(np.int64)
    )
    candidates = common_words.take(pa.array(indices, mask=indices == len(common_words)))
    counts = (
        pc.if_else(
            pc.equal(candidates["word"], tokens.distinct), candidates["count"], 0
        )
        .fill_null(0)
        .to_numpy()
    )
    is_uncommon = (counts == 0)[tokens.codes]
    uncommon_words = tokens.distinct.take(tokens.codes[is_uncommon])
    return {
        "n_tokens": np.diff(tokens.bounds),
        "common_sum": sum_segments(
            np.where(counts > 0, np.log10(counts + 0.5), 0.0)[tokens.codes],
            tokens.bounds,
        ),
        "others": pa.ListArray.from_arrays(
            sizes_to_offsets(sum_segments(is_uncommon, tokens.bounds)), uncommon_words
        ),
    }
