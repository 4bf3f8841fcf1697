"""Spark SQL expressions for parsing the query strings of tracking requests.

A query is decoded before it is split, so an encoded ``&`` or ``=`` also acts as a delimiter. A
value ends at the next ``=``, a bare key has an empty value, and a duplicate key takes its last
value. Neither ``parse_url`` nor ``str_to_map`` has these semantics.

The functions take and return SQL strings, so that the DataFrame operators and the registered SQL
functions share one definition.
"""

NULL_REQUEST = "null_request"
BAD_ESCAPE = "bad_escape"
BAD_PARAMETER = "bad_parameter"

# The query starts after the last '?' that is followed by text. Matches any method and any path except '/'.
QUERY_PATTERN = r"\S /\S+\?(\S+)"


def extract_raw_query(request: str) -> str:
    """Extract the undecoded query string, or an empty string if the request has none."""
    return f"regexp_extract({request}, r'{QUERY_PATTERN}', 1)"


def decode(query: str) -> str:
    """URL-decode the query and put ``&`` before and ``==`` after every parameter.

    In that form every key, even a bare one, appears as ``&key=`` and has a value terminated by ``=``,
    so parameters can be looked up by plain substring search.
    """
    return f"concat('&', replace(try_url_decode({query}), '&', '==&'), '==')"


def fault(query: str, decoded: str) -> str:
    """Return the request's parse error code, or null if it is valid."""
    return (
        f"CASE WHEN {query} IS NULL THEN '{NULL_REQUEST}' "
        f"WHEN contains({query}, '%') AND {query} RLIKE '%(?![0-9A-Fa-f]{{2}})' THEN '{BAD_ESCAPE}' "
        rf"WHEN contains({decoded}, '&===') AND {decoded} RLIKE r'&===++(&|\z)' THEN '{BAD_PARAMETER}' END"
    )


def value(query: str, decoded: str, key: str) -> str:
    """Return the value of ``key``: null if the key is missing, or an empty string if there is no query."""
    if not key or set(key) & set("&='\\$"):
        raise ValueError(f"not a usable parameter name: {key!r}")
    marker = f"'&{key}='"
    return (
        f"CASE WHEN {query} = '' THEN '' WHEN contains({decoded}, {marker}) "
        f"THEN substring_index(substring_index({decoded}, {marker}, -1), '=', 1) END"
    )


def entries(decoded: str) -> str:
    """Return each distinct non-empty key and its value, as an array of ``(param, value)`` structs."""
    keys = f"transform(split({decoded}, '&'), piece -> substring_index(piece, '=', 1))"
    last_value = f"substring_index(substring_index({decoded}, concat('&', key, '='), -1), '=', 1)"
    return (
        f"transform(array_remove(array_distinct({keys}), ''), "
        f"key -> named_struct('param', key, 'value', {last_value}))"
    )
