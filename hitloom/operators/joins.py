"""Skew-resistant joins that avoid sending all rows of a hot key to a single task."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.functions.text import column


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` using null-safe equality.

    Spark broadcasts ``lookup_df`` only if its measured size is small. Otherwise it splits skewed
    partitions, but only when both sides come directly from a shuffle, which isn't the case after an
    aggregation on the same keys. Null-safe keys hash differently from plain ones, forcing that shuffle.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(lookup_key))
        for key, lookup_key in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    size_col: str,
    how: str = "inner",
    rows_per_task: int = 2_000_000,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup_join`` with hot keys salted. ``size_col`` in ``lookup_df`` holds each key's row count.

    A key's rows are salted into buckets of about ``rows_per_task``, and its lookup rows are replicated to each.
    Only keys with multiple buckets are broadcast, and there is at most one per ``rows_per_task`` rows.
    These hot keys are read from ``lookup_df``, or from ``sizes``, an optional cheaper table with the same counts.
    """
    num_salts = F.greatest(F.ceil(F.col(size_col) / rows_per_task), F.lit(1))
    hot_keys = (lookup_df if sizes is None else sizes).filter(
        F.col(size_col) > rows_per_task
    )
    hot_keys = hot_keys.select(*keys, num_salts.alias("_pieces")).distinct()
    salt = F.zeroifnull(F.pmod(F.xxhash64(*df.columns), "_pieces"))
    salted = lookup_join(df, F.broadcast(hot_keys), keys, "left").select(
        *df.columns, salt.alias("_salt")
    )
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def map_lookup(key: Column | str, mapping: Mapping, map_type: str) -> Column:
    """Look up ``key`` in a small dictionary cast to ``map_type``, such as ``map<int, bigint>``; null if missing."""
    value_type = map_type.partition(",")[2]
    return F.from_json(
        F.lit(json.dumps(dict(mapping))), f"map<string,{value_type}"
    ).cast(map_type)[column(key)]
