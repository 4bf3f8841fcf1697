"""Strict parsing and consistent serialization of JSON messages."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from hitloom.schemas import record_schema

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# These field names are randomized on every run so that payloads can't spoof them.
_ENVELOPE, _SEAL, _ERROR = (f"_{uuid.uuid4().hex}" for _ in range(3))
_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def to_json_document(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object with explicit nulls and second-precision local timestamps."""
    return F.to_json(
        F.struct(*fields),
        {"ignoreNullFields": "false", "timestampNTZFormat": TIME_FORMAT},
    )


def parse_json_fields(payload: Column, fields: Sequence[str]) -> Column:
    """Parse the given top-level fields into a struct of strings; extract it with ``unwrap_parsed_json``."""
    return _parse_with_sentinel(payload, record_schema(*fields, _SEAL))


def parse_tagged_map(payload: Column) -> Column:
    """Parse all top-level entries into a string map, keeping duplicate keys; extract it with ``unwrap_parsed_json``.

    Every JSON string, including keys, is prefixed with the type tag ``s`` to distinguish ``"1"`` from ``1``.
    """
    return _parse_with_sentinel(
        F.regexp_replace(payload, _STRING_LITERAL, '"s$1"'),
        MapType(StringType(), StringType()),
    )


def strip_type_tag(key: Column) -> Column:
    """Remove the type tag from a ``parse_tagged_map`` key to recover the original key."""
    return F.substr(key, F.lit(2))


def json_type(value: Column) -> Column:
    """Return the JSON type of a ``parse_tagged_map`` value."""
    first_char = value.substr(1, 1)
    return (
        F.when(first_char == "s", "string")
        .when(first_char.isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def unwrap_parsed_json(parsed: Column) -> Column:
    """Return the parsed payload, or null unless it was exactly one standard JSON object."""
    items = parsed[_ENVELOPE]
    is_valid = (
        parsed[_ERROR].isNull()
        & (F.size(items) == 2)
        & F.get(items, 1)[_SEAL].isNotNull()
    )
    return F.when(is_valid, F.get(items, 0))


def _parse_with_sentinel(payload: Column, element_type: DataType) -> Column:
    """Parse the payload wrapped in an array that ends with a sentinel.

    On its own, ``from_json`` stops after the first value and ignores trailing content. With the
    wrapper, trailing content either makes the array malformed or displaces the sentinel.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_ENVELOPE}":['), payload, F.lit(f',{{"{_SEAL}":""}}]}}')
    )
    schema = record_schema(_ENVELOPE, _ERROR, **{_ENVELOPE: ArrayType(element_type)})
    return F.from_json(
        wrapped, schema, _STANDARD_JSON | {"columnNameOfCorruptRecord": _ERROR}
    )
