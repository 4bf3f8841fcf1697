"""Validation and cleaning helpers for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_non_empty(first: Column | str, *others: Column | str) -> Column:
    """Return a predicate matching rows in which none of the fields is null or empty."""
    is_non_empty = column(first) != ""
    return is_non_empty & all_non_empty(*others) if others else is_non_empty


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null so that aggregates skip them."""
    return F.when(all_non_empty(text), column(text))


def placeholder_to_null(text: Column | str) -> Column:
    """Replace a log field's missing-value placeholders, ``-`` and the empty string, with null."""
    return F.when(~column(text).isin("", "-"), column(text))


def parse_unsigned_int(text: Column | str, max_digits: int) -> Column:
    """Parse up to ``max_digits`` ASCII digits; signs, whitespace, fractions and longer values yield null."""
    digits = column(text)
    return F.when(
        digits.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), digits.try_cast("bigint")
    )
