"""Spark SQL expressions for parsing the nginx ``main`` log format.

    addr - user [clock offset] "method target protocol" status bytes "referer" "agent" "forwarded"

The functions take and return SQL strings, so that the DataFrame operators and the registered SQL
functions share one definition.
"""

import re

from hitloom.functions.clock import HOUR, MINUTE, AnyZone

NULL_LINE = "null_line"
NO_MATCH = "no_match"
BAD_TIME = "bad_time"

# The pattern is unanchored to allow a syslog prefix or extra trailing fields. Matches start only at token
# boundaries, and possessive quantifiers limit backtracking, so malformed lines are cheap to reject.
_COMMON_PREFIX_PATTERN = (
    r"(?<!\S)(?<addr>\S++) - (?<user>\S++) \[(?<clock>\S++)(?<timeGap>\s)(?<offset>\S+)\] "
    r'"(?<method>\S++)(?<requestGap>\s)(?<target>\S++)\s\S+" (?<status>\d++) '
)
LINE_PATTERN = (
    _COMMON_PREFIX_PATTERN
    + r'(?<bytes>\d++) "(?<referer>\S+)" "(?<agent>[^"]*+)" "(?<forwarded>\S+)"'
)
# Servers also log '-' as the size, empty referers, and a multi-hop or missing X-Forwarded-For field.
LENIENT_PATTERN = (
    _COMMON_PREFIX_PATTERN
    + r'(?<bytes>\d++|-) "(?<referer>[^"]*+)" "(?<agent>[^"]*+)"(?: "(?<forwarded>[^"]*+)")?'
)
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

_GROUP_INDICES = {
    group: index
    for index, group in enumerate(re.findall(r"\(\?<(\w+)>", LINE_PATTERN), start=1)
}
_WHITESPACE_GROUPS = ("timeGap", "requestGap", "agent")
_TOKEN_GROUPS = tuple(
    group for group in _GROUP_INDICES if group not in _WHITESPACE_GROUPS
)
_TIMESTAMP_LENGTH = len("29/Feb/2024:13:05:09")


def split_line(line: str) -> str:
    """Split a line into an array of its parts with a single regex match.

    Spark extracts only one group per match, so the line is rewritten as its capture groups, with those
    that can contain whitespace last, and then split once. An unmatched line yields empty parts.
    """
    group_refs = {group: f"${index}" for group, index in _GROUP_INDICES.items()}
    replacement = " ".join(
        [
            *map(group_refs.get, _TOKEN_GROUPS),
            "".join(map(group_refs.get, _WHITESPACE_GROUPS)),
        ]
    )
    full_pattern = rf"(?s)\A(?:.*?{LINE_PATTERN})?.*+"
    return f"split(regexp_replace({line}, r'{full_pattern}', '{replacement}'), ' ', {len(_TOKEN_GROUPS) + 1})"


def split_line_leniently(line: str) -> str:
    """Split like ``split_line`` with the lenient pattern, one match per group; meant for the few unmatched lines."""
    groups = {
        group: f"regexp_extract({line}, r'{LENIENT_PATTERN}', {index})"
        for group, index in _GROUP_INDICES.items()
    }
    return f"array({', '.join(map(groups.get, _TOKEN_GROUPS))}, concat({', '.join(map(groups.get, _WHITESPACE_GROUPS))}))"


def _extract_groups(parts: str) -> dict[str, str]:
    token_groups = {
        group: f"{parts}[{index}]" for index, group in enumerate(_TOKEN_GROUPS)
    }
    remainder = f"{parts}[{len(_TOKEN_GROUPS)}]"
    return token_groups | {
        "timeGap": f"substr({remainder}, 1, 1)",
        "requestGap": f"substr({remainder}, 2, 1)",
        "agent": f"substr({remainder}, 3)",
    }


def extract_utc_offset(parts: str) -> str:
    """Extract the line's UTC offset as logged by the server."""
    return _extract_groups(parts)["offset"]


def parse_logged_millis(parts: str) -> str:
    """Parse the logged timestamp and offset into epoch milliseconds, or null if they are invalid."""
    groups = _extract_groups(parts)
    timestamp = f"concat({groups['clock']}, {groups['timeGap']}, {groups['offset']})"
    # The format alone would accept signed years, which can overflow a timestamp.
    return (
        f"CASE WHEN length({groups['clock']}) = {_TIMESTAMP_LENGTH} "
        f"THEN unix_millis(try_to_timestamp({timestamp}, '{TIME_FORMAT}')) END"
    )


def fault(parts: str, logged_ms: str) -> str:
    """Return the line's parse error code, or null if it is valid."""
    return (
        f"CASE WHEN {parts} IS NULL THEN '{NULL_LINE}' WHEN {parts}[0] = '' THEN '{NO_MATCH}' "
        f"WHEN {logged_ms} IS NULL THEN '{BAD_TIME}' END"
    )


def extract_log_fields(
    parts: str, logged_ms: str, fallback_ms: str, server_zone: AnyZone | None
) -> dict[str, str]:
    """Return expressions for the nine log fields, keyed by name.

    The timestamp is interpreted in ``server_zone``; the logged offset applies only if the zone is
    ``None``. An unmatched line has empty fields and ``fallback_ms`` as its time.
    """
    groups = _extract_groups(parts)
    millis = logged_ms
    if server_zone is not None:
        hhmm = f"try_cast({groups['offset']} AS SMALLINT)"
        millis = server_zone.instant_sql(
            f"{logged_ms} + ({hhmm} div 100) * {HOUR} + ({hhmm} % 100) * {MINUTE}"
        )
    return {
        "remote_addr": groups["addr"],
        "remote_user": groups["user"],
        "time_local": f"if({groups['addr']} = '', {fallback_ms}, {millis})",
        "request": f"concat({groups['method']}, {groups['requestGap']}, {groups['target']})",
        "status": groups["status"],
        "body_bytes_sent": groups["bytes"],
        "http_referer": groups["referer"],
        "http_user_agent": groups["agent"],
        "http_x_forwarded_for": groups["forwarded"],
    }
