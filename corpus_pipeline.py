"""Build training sequences from raw documents: quality filtering, near-deduplication, redaction, mixing and packing.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last return only the five columns of ``documents``. Empty input produces empty output, texts are
never truncated, and a null id, language or source is treated as a regular value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.llm import recipe
from hitloom.llm.corpus import apply_decisions, read
from hitloom.llm.secrets import SecretScanner
from hitloom.llm.simhash import drop_near_duplicates
from hitloom.workspace import materialize


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labelled as good as the target distribution.

    Null and blank texts are dropped and duplicates are sampled individually. With no good labels, the rest are kept.
    """
    return apply_decisions(
        docs,
        recipe.resample_by_quality(docs, read(spark, sf_dir, "labels")),
        F.col("kept"),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Null and blank texts form one group."""
    return drop_near_duplicates(docs, recipe.find_near_duplicates(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret. All rows are kept, including duplicates, and null texts stay null."""
    return SecretScanner().redact(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the source weights, emitting up to three copies of each with its original id.

    Null and blank texts use no budget and are emitted at least once per full epoch of their source.
    """
    return apply_decisions(docs, recipe.mix(docs), F.col("copies"), by=["source"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of token ids. A null text yields only the end token."""
    return recipe.sequences(docs)


STAGES = [
    ("quality_classifier", select_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
