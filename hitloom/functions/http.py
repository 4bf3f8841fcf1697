"""HTTP request attributes derived from structured access-log fields."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitloom.functions.text import (
    empty_to_null,
    placeholder_to_null,
    parse_unsigned_int,
)


def client() -> Column:
    """Return the first X-Forwarded-For address, falling back to ``remote_addr``, or null if that is empty."""
    forwarded = placeholder_to_null(F.substring_index("http_x_forwarded_for", ",", 1))
    return F.coalesce(forwarded, empty_to_null("remote_addr"))


def has_target() -> Column:
    """Check whether the request has both a method and a target."""
    return F.col("request").contains(" ")


def method() -> Column:
    """Return the HTTP method: the request up to its first space."""
    return F.substring_index("request", " ", 1)


def path() -> Column:
    """Return the request target without its query string. The result is not URL-decoded."""
    return F.substring_index(F.substr("request", F.instr("request", " ") + 1), "?", 1)


def route() -> Column:
    """Return the path with every all-digit segment replaced by ``:id``."""
    return F.regexp_replace(path(), r"(?<![^/])[0-9]++(?![^/])", ":id")


def status_class() -> Column:
    """Return the first digit of a three-digit status code, or null for any other value."""
    status = F.col("status")
    return F.when(status.rlike(r"\A[0-9]{3}\z"), status.substr(1, 1).try_cast("int"))


def is_server_error() -> Column:
    """Check whether the status code is 5xx."""
    return status_class() == 5


def response_bytes() -> Column:
    """Return the response body size, or null if it wasn't logged."""
    return parse_unsigned_int("body_bytes_sent", 12)


def referer_host() -> Column:
    """Return the lowercase host of an HTTP(S) referer, ``(direct)`` if there is no referer, else ``(other)``."""
    host = F.regexp_extract("http_referer", r"\A(?i:https?)://([^/?#:]*)", 1)
    lowercase_host = F.translate(
        F.nullif(host, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    is_direct = placeholder_to_null("http_referer").isNull()
    return F.when(is_direct, "(direct)").otherwise(
        F.coalesce(lowercase_host, F.lit("(other)"))
    )


def agent_product() -> Column:
    """Return the first product name in the user agent, or ``(none)``."""
    product = F.substring_index(F.substring_index("http_user_agent", "/", 1), " ", 1)
    return F.coalesce(placeholder_to_null(product), F.lit("(none)"))


def agent_major() -> Column:
    """Return the major version of the first user-agent product as a string, or null."""
    return F.nullif(
        F.regexp_extract("http_user_agent", r"\A[^/ ]*+/([0-9]+)", 1), F.lit("")
    )
