"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})
EMBEDDINGS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    *"text_hash size quality weight target copies taken before score rank kept spans masked start length ids".split(),
    *"fingerprint root shard offset row identity words lines windows quartiles slice place count lot origin".split(),
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    """Build a row for the ``documents`` table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def generate_text(
    seed: int, n_words: int = 120, syllables: str = "ta ro mi en ul ka so vi"
) -> str:
    """Generate multiline text of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "".join(
        word + (".\n" if i % 15 == 14 else " ") for i, word in enumerate(words)
    ).strip()


def edge_case_documents() -> list[tuple]:
    """Return typical rows plus nulls in every column, blank and very long texts, and duplicate rows and IDs."""
    typical_rows = [
        document(i, generate_text(i, 20 + 9 * i), source=f"s{i % 4}") for i in range(24)
    ]
    return typical_rows + [
        document(30, None),
        document(31, ""),
        document(32, " \t\r\n\x0b\x0c"),
        document(33, "One"),
        document(34, "ÉCOLE  École\u00a0x 😀\u2028中文 \x00 it's <|endoftext|> İ\x1c"),
        document(35, generate_text(35, 40_000)),
        document(36, "x" * 20_000),
        document(-7, generate_text(37), None, None),
        (None, None, None, None, None),
        document(None, generate_text(38)),
        document(None, generate_text(39)),
        document(2**40, generate_text(40), source="é"),
        document(5, generate_text(41)),
        *[typical_rows[3]] * 2,
    ]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, adding columns with conflicting names."""
    return (
        spark.createDataFrame(_table(rows, schema))
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x")))
    )


def write_tables(
    data_dir: Path,
    documents: Iterable[tuple] = (),
    labels: Iterable[tuple] = (),
    embeddings: Iterable[tuple] = (),
) -> str:
    """Write the tables as Parquet, adding columns with conflicting names, and return the directory path."""
    tables = {
        "documents": (documents, DOCUMENTS),
        "labels": (labels, LABELS),
        "embeddings": (embeddings, EMBEDDINGS),
    }
    for name, (rows, schema) in tables.items():
        table = _table(rows, schema)
        for extra_column in sorted(set(CONFLICTING_COLUMNS) - set(schema.names)):
            table = table.append_column(extra_column, pa.repeat("x", len(table)))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
