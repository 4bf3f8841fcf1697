"""Queries that run the operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.llm import recipe
from hitloom.llm.corpus import broadcast_if_small, in_fold, read, text_hash
from hitloom.llm.language_model import LanguageModel
from hitloom.llm.neighbours import find_nearest_neighbours
from hitloom.llm.quality_rules import apply_quality_rules
from hitloom.llm.secrets import SECRET_FORMATS, SecretScanner
from hitloom.llm.token_store import TokenStore
from hitloom.llm.tokenization import Encoder, get_vocabulary_path
from hitloom.llm.toxicity import ToxicityModel
from hitloom.workspace import new_scratch_path


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix."""
    mix = recipe.mix(read(spark, data_dir, "documents"))
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "quality",
        "epochs",
        "copies",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each row whose id is divisible by 20, excluding the row itself."""
    embeddings = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 20 == 0), embeddings, k=20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, with a quarter of the documents ``held_out`` from training.

    The labels supply only the positive examples and the class prior; training uses no labelled negatives.
    Duplicate texts count once, both in the prior and in training.
    """
    documents = read(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    labels = read(spark, data_dir, "labels").filter(~held_out)
    is_toxic = F.col("toxic") == 1
    labelled = documents.select("doc_id", text_hash()).join(
        labels.select("doc_id", "toxic"), "doc_id"
    )
    text_labels = labelled.groupBy("text_hash").agg(
        F.max(is_toxic.cast("int")).alias("toxic")
    )
    prior = text_labels.agg(F.avg("toxic")).first()[0] or 0.0
    positives = documents.join(
        broadcast_if_small(labels.filter(is_toxic).select("doc_id")),
        "doc_id",
        "left_semi",
    )
    model = ToxicityModel.train(positives, documents.filter(~held_out), prior)
    predicted = (F.col("score") >= 0.3).cast("int")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of known-format matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    known_kinds = [secret_format.kind for secret_format in SECRET_FORMATS]
    scanned = SecretScanner().scan(read(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    return recipe.sequences(read(spark, data_dir, "documents")).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, with a fifth of the documents ``held_out`` from training."""
    documents = read(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    model = LanguageModel.train(documents.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return recipe.find_near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", fingerprint, "component_id"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then fetch each through its index and report a checksum."""
    encoder = Encoder(
        spark, get_vocabulary_path("word_bpe_49k.json"), recipe.EOS_TOKEN_ID
    )
    store = TokenStore.write(
        read(spark, data_dir, "documents"),
        new_scratch_path(spark, "token-store"),
        encoder,
    )
    return store.fetch(store.keys()).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules for its language and source."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = apply_quality_rules(read(spark, data_dir, "documents"))
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failed_rules"
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against those labelled high quality, and whether it is sampled."""
    sample = recipe.resample_by_quality(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    return sample.select("doc_id", "kept", "log_weight", "rank")
