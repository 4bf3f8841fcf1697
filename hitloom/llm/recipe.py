"""Production settings for the operators shared by the queries and the corpus pipeline stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.llm.corpus import sample_labelled_documents
from hitloom.llm.importance import fit_log_ratios, resample
from hitloom.llm.mixing import mix_sources, round_robin_weights
from hitloom.llm.packing import pack_sequences
from hitloom.llm.simhash import group_near_duplicates
from hitloom.llm.tokenization import Encoder, get_vocabulary_path

EOS_TOKEN_ID = 1


def resample_by_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply importance resampling, using the documents whose ``quality`` label is 1 as the target distribution."""
    target = sample_labelled_documents(documents, labels.filter(F.col("quality") == 1))
    return resample(documents, fit_log_ratios(documents, target))


def find_near_duplicates(documents: DataFrame) -> DataFrame:
    """Group near duplicates by SimHash over three-word shingles, with a maximum Hamming distance of 3."""
    return group_near_duplicates(documents, shingle_words=3, max_distance=3)


def mix(documents: DataFrame) -> DataFrame:
    """Mix sources with weights 5, 2 and 1, a budget equal to the corpus word count, and at most three epochs."""
    return mix_sources(
        documents, round_robin_weights([5, 2, 1]), budget_share=1.0, max_epochs=3
    )


def sequences(documents: DataFrame) -> DataFrame:
    """Build sequences of up to 2,048 byte-level tokens, one per document chunk, each with a token id checksum."""
    encoder = Encoder(
        documents.sparkSession, get_vocabulary_path("byte_bpe_50k.json"), EOS_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    offset = F.lit(0).cast("bigint").alias("offset")
    return pack_sequences(documents, encoder, max_length=2048).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "batch",
        "ids",
    )
