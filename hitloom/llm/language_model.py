"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

The filter stores every training n-gram, so it grows with the corpus by about two bytes per distinct
n-gram. A filter within the size threshold is broadcast, which avoids shuffling the texts. A larger one
stays distributed, and lookup requests are shuffled to its shards. Both strategies give the same scores.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    groups,
    lots,
    get_bytes_and_offsets,
    unpack_numbers,
)
from hitloom.llm.bloom import Codebook, Filter, assign_shards
from hitloom.llm.corpus import select_texts
from hitloom.llm.ngrams import (
    KEY_BATCH_SIZE,
    Smoothing,
    sum_common_word_log_counts,
    count_keys,
    count_words,
    compute_ngram_keys,
    compute_log_probabilities,
    pack_by_group,
    tokenize_with_eos,
)
from hitloom.operators.joins import lookup_join
from hitloom.workspace import materialize, shuffle_partitions

_SCORED_SCHEMA = (
    "doc_id long, score double, n_tokens long, common_sum double, others array<binary>"
)
_WORDS_PER_PAGE = 1024

_Scorer = Callable[
    [Callable[[np.ndarray], np.ndarray], Iterable[pa.RecordBatch]],
    Iterator[pa.RecordBatch],
]


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. Tokens are a text's ASCII-lowercased words, followed by an EOS token.

    ``pages`` stores the Bloom filter as rows of ``shard``, ``page`` and ``words``. ``vocabulary`` stores
    the exact ``count`` of each ``word``, used for the unigram baseline.
    """

    pages: DataFrame
    vocabulary: DataFrame
    order: int
    shards: int
    codebook: Codebook
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        order: int = 2,
        base: float = 1.5,
        bits_per_entry: float = 12.0,
    ) -> "LanguageModel":
        """Count all n-grams of up to ``order`` tokens in ``text``, quantising the counts to powers of ``base``.

        Duplicate rows are counted separately, and a null text counts as a single EOS token. A model
        trained on empty input assigns probability 1 to every text.
        """
        if order < 1 or base <= 1 or bits_per_entry <= 0:
            raise ValueError(
                "order must be at least 1, base above 1 and bits_per_entry positive"
            )
        spark = documents.sparkSession
        corpus = select_texts(documents)
        codebook = Codebook.with_base(base)
        word_counts = corpus.mapInArrow(count_words, "word binary, count long")
        vocabulary = materialize(
            word_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
        )
        num_tokens, vocab_size = (
            vocabulary.agg(F.sum("count"), F.count("*")).fillna(0).first()
        )

        num_shards = max(
            shuffle_partitions(spark), math.ceil(num_tokens * order / KEY_BATCH_SIZE)
        )
        ngram_counts = corpus.mapInArrow(
            partial(count_keys, order, num_shards),
            "shard long, keys binary, counts binary",
        )
        by_shard = (
            spark.range(num_shards)
            .toDF("shard")
            .groupBy("shard")
            .cogroup(ngram_counts.groupBy("shard"))
        )
        pages = by_shard.applyInArrow(
            lambda shard, partial_counts: _build_shard(
                codebook, bits_per_entry, shard, partial_counts
            ),
            "shard long, page long, words binary",
        )
        return cls(
            materialize(pages, "filter"),
            vocabulary,
            order,
            num_shards,
            codebook,
            num_tokens,
            vocab_size,
        )

    def filter_bytes(self) -> int:
        """Return the size of the Bloom filter in bytes."""
        return self.pages.agg(F.sum(F.length("words"))).first()[0]

    def score(
        self,
        documents: DataFrame,
        smoothing: Smoothing = Smoothing(),
        max_broadcast_bytes: int = 256 << 20,
        max_common_bytes: int = 32 << 20,
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens`` and ``score``, the log10 probability of its full ``text``.

        For comparison, ``n_known`` counts the tokens seen in training, and ``base_score`` is the exact
        log10 probability under a unigram model with add-0.5 smoothing. To compute these two, the most
        common words are broadcast, up to ``max_common_bytes``, and the rest are looked up with a join.

        A null or empty text is scored as a single EOS token. Duplicate rows and rows with null ids
        are preserved. Other columns are ignored, and empty input returns no rows.
        """
        order = self.order
        unigram_mass = self.train_tokens + 0.5 * (self.distinct_tokens + 1)
        is_common = F.col("count") >= self._least_common_count(max_common_bytes)
        common_words = (
            self.vocabulary.filter(is_common)
            .withColumn("hash", F.xxhash64("word"))
            .toArrow()
            .sort_by("hash")
        )
        common_words = documents.sparkSession.sparkContext.broadcast(common_words)

        def score_batches(
            get_counts: Callable, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for chunk in lots(batches):
                tokens = tokenize_with_eos(chunk["text"])
                score = compute_log_probabilities(
                    tokens, order, get_counts, unigram_mass, smoothing
                )
                baseline = sum_common_word_log_counts(tokens, common_words.value)
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "score": score, **baseline}
                )

        probe = (
            self._probe_broadcast
            if self.filter_bytes() <= max_broadcast_bytes
            else self._probe_shards
        )
        with_row_ids = probe(select_texts(documents), score_batches).withColumn(
            "row", F.monotonically_increasing_id()
        )
        scored = materialize(with_row_ids, "scored")

        uncommon_words = scored.select("row", F.explode("others").alias("word"))
        rare_stats = lookup_join(uncommon_words, self.vocabulary, ["word"]).groupBy(
            "row"
        )
        rare_stats = rare_stats.agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 0.5)).alias("rare_sum"),
        )
        n_tokens = F.col("n_tokens")
        n_unknown = F.size("others") - F.col("n_rare")
        log_counts = (
            F.col("common_sum") + F.col("rare_sum") + n_unknown * math.log10(0.5)
        )
        return (
            scored.join(rare_stats, "row", "left")
            .fillna({"n_rare": 0, "rare_sum": 0.0})
            .select(
                "doc_id",
                "n_tokens",
                (n_tokens - n_unknown).alias("n_known"),
                (log_counts - n_tokens * math.log10(unigram_mass)).alias("base_score"),
                "score",
            )
        )

    def _least_common_count(self, max_bytes: int) -> int:
        """Return the lowest power-of-two count threshold such that the words meeting it fit in ``max_bytes``."""
        sizes_by_bit_length = self.vocabulary.groupBy(F.length(F.bin("count"))).agg(
            F.sum(F.length("word") + 20)
        )
        for bit_length, size in sorted(sizes_by_bit_length.collect(), reverse=True):
            max_bytes -= size
            if max_bytes < 0:
                return 1 << bit_length
        return 1

    def _probe_broadcast(self, corpus: DataFrame, scorer: _Scorer) -> DataFrame:
        pages = self.pages.toArrow().sort_by(
            [("shard", "ascending"), ("page", "ascending")]
        )
        shard_sizes = np.bincount(
            pages["shard"].to_numpy(), pc.binary_length(pages["words"]).to_numpy() // 8
        )
        broadcast_filter = corpus.sparkSession.sparkContext.broadcast(
            (unpack_numbers(pages["words"], np.uint64), sizes_to_offsets(shard_sizes))
        )
        codebook = self.codebook
        return corpus.mapInArrow(
            partial(
                scorer,
                lambda keys: Filter(*broadcast_filter.value).counts(keys, codebook),
            ),
            _SCORED_SCHEMA,
        )

    def _probe_shards(self, corpus: DataFrame, scorer: _Scorer) -> DataFrame:
        """Look up each chunk's distinct keys in the shards, then cogroup the counts with the chunk to score it."""
        chunked = corpus.mapInArrow(
            _assign_chunk_ids, "doc_id long, text string, lot long"
        )
        chunk_id = F.shiftleft(F.spark_partition_id().cast("bigint"), 32) + F.col("lot")
        chunked = materialize(chunked.withColumn("lot", chunk_id), "lots")
        requests = chunked.mapInArrow(
            partial(_build_count_requests, self.order, self.shards),
            "shard long, keys binary, lot long",
        )
        responses = (
            requests.unionByName(self.pages, allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions("shard", F.asc_nulls_last("page"))
            .mapInArrow(
                partial(_lookup_counts, self.codebook),
                "asker long, keys binary, counts binary",
            )
        )
        by_chunk = chunked.groupBy("lot").cogroup(responses.groupBy("asker"))
        return by_chunk.applyInArrow(
            lambda chunk, chunk_responses: _score_with_counts(
                scorer, chunk, chunk_responses
            ),
            _SCORED_SCHEMA,
        )


def _build_shard(
    codebook: Codebook, bits_per_entry: float, shard: pa.Table, partial_counts: pa.Table
) -> pa.Table:
    encoded_keys = pa.array(
        unpack_numbers(partial_counts["keys"], np.uint64)
    ).dictionary_encode()
    counts = np.bincount(
        encoded_keys.indices.to_numpy(),
        unpack_numbers(partial_counts["counts"], np.uint32),
    )
    filter_words = Filter.build(
        encoded_keys.dictionary.to_numpy(), counts, codebook, bits_per_entry
    ).words
    pages = pack_by_group(
        "page", np.arange(len(filter_words)) // _WORDS_PER_PAGE, words=filter_words
    )
    return pa.table(
        pages.add_column(0, "shard", pa.repeat(shard["shard"][0], len(pages)))
    )


def _assign_chunk_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk_id, chunk in enumerate(lots(batches)):
        yield chunk.append_column("lot", pa.repeat(chunk_id, len(chunk)))


def _build_count_requests(
    order: int, num_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk_id, chunk_batches in groups(batches, "lot"):
        for batch in chunk_batches:
            keys = np.unique(
                compute_ngram_keys(tokenize_with_eos(batch["text"]), order)[0]
            )
            requests = pack_by_group(
                "shard", assign_shards(keys, num_shards), keys=keys
            )
            yield requests.append_column("lot", pa.repeat(chunk_id, len(requests)))


def _lookup_counts(
    codebook: Codebook, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load each shard's filter pages, which must be sorted first, then stream its lookup requests against them."""
    for _, shard_batches in groups(batches, "shard"):
        filter_words = np.zeros(0, np.uint64)
        for batch in shard_batches:
            filter_words = np.append(
                filter_words, unpack_numbers(batch["words"].drop_null(), np.uint64)
            )
            requests = batch.filter(batch["keys"].is_valid())
            if len(requests):
                keys, offsets = get_bytes_and_offsets(requests["keys"])
                counts = Filter(filter_words, np.array([0, len(filter_words)])).counts(
                    keys.view(np.uint64), codebook
                )
                packed_counts = to_binary_array(counts, offsets // 8)
                yield pa.record_batch(
                    {
                        "asker": requests["lot"],
                        "keys": requests["keys"],
                        "counts": packed_counts,
                    }
                )


def _score_with_counts(
    scorer: _Scorer, chunk: pa.Table, responses: pa.Table
) -> pa.Table:
    response_keys = pa.array(unpack_numbers(responses["keys"], np.uint64))
    counts = unpack_numbers(responses["counts"], np.float64)
    scored = scorer(
        lambda keys: counts[pc.index_in(keys, response_keys).to_numpy()],
        chunk.to_batches(),
    )
    return pa.Table.from_batches(scored)
