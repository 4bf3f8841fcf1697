"""Corpus table access and helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def text_hash() -> Column:
    """Hash the text to distinguish documents with a duplicate or null ``doc_id``."""
    return F.xxhash64(sanitized_text()).alias("text_hash")


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``extra_cols`` and the sanitized, non-null ``text``."""
    return documents.select(
        F.col("doc_id").cast("bigint"), *extra_cols, sanitized_text().alias("text")
    )


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` equals ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def uniform(namespace: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a hash-based uniform value in (0, 1) that is deterministic across reruns and task retries."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"{namespace}:{seed}"), *key_cols), 12)
        + 0.5
    ) / float(1 << 52)


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: Column | str) -> DataFrame:
    """Return all rows if they fit, otherwise a deterministic uniform sample of about, and at most, ``max_rows``."""
    row_count = df.count()
    if row_count <= max_rows:
        return df
    random_value = uniform("sample", 0, *key_cols)
    return (
        df.filter(random_value < max_rows / row_count)
        .orderBy(random_value)
        .limit(max_rows)
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``labels``, sampled down to at most ``max_examples`` ids.

    The limit allows the ids to be broadcast, which avoids shuffling the text.
    """
    ids = bounded_sample(labels.select("doc_id"), max_examples, "doc_id")
    return select_texts(documents).join(F.broadcast(ids), "doc_id", "left_semi")


def broadcast_if_small(keys: DataFrame, max_keys: int = 2_000_000) -> DataFrame:
    """Add a broadcast hint if ``keys`` has at most ``max_keys`` rows, so that joins avoid shuffling the text."""
    return F.broadcast(keys) if keys.count() <= max_keys else keys


def apply_decisions(
    documents: DataFrame,
    decisions: DataFrame,
    num_copies: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each document's ``DOCUMENT_COLUMNS``, repeated ``num_copies`` times as evaluated on its decision.

    Decisions are joined to documents on ``doc_id``, ``text_hash`` and the ``by`` columns. Rows with the
    same join key are deduplicated before the shuffle, and the copy counts of their decisions are summed.
    """
    join_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text_hash", *by
    ).alias("identity")
    copy_counts = (
        decisions.groupBy(join_key)
        .agg(F.sum(num_copies.cast("bigint")).alias("copies"))
        .filter("copies > 0")
    )
    grouped = documents.select(*DOCUMENT_COLUMNS, text_hash()).groupBy(join_key)
    joined = grouped.agg(F.min(F.struct(*DOCUMENT_COLUMNS)).alias("row")).join(
        copy_counts, "identity"
    )
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
