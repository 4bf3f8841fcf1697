"""Example-based and fuzz tests for log line, query string and JSON parsing. All malformed input is synthetic."""

import json
import re
from datetime import datetime
from functools import partial
from urllib.parse import unquote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hitloom.functions.clock import SITE_ZONE, Zone
from hitloom.functions.sql import register_functions
from hitloom.operators import parsing
from hitloom.plans import decoding
from hitloom.schemas import EVENT_FIELDS, LOG_FIELDS
from hitloom.sources.tables import read_table
from tests.compare import collect_rows
from tests.samples import LINE, NOON, make_dataframe, message

FIELDS = (
    "192.0.2.10",
    "-",
    1616654856000,
    "POST /collect?evt=pv",
    "200",
    "0",
    "-",
    "Agent/1.0 (test)",
    "192.0.2.1",
)
PLACEHOLDER = ("", "", NOON, "", "", "", "", "", "")
EMPTY_QUERY_FIELDS = dict.fromkeys(EVENT_FIELDS, "")

fuzz_settings = settings(max_examples=4, deadline=None, database=None)
random_generators = st.randoms(use_true_random=True)


def parse(spark, parser, table, input_column, texts, *columns):
    """Parse each text and return the selected columns in input order."""
    parsed_df = parser(
        make_dataframe(
            spark, table, [message(**{input_column: text}) for text in texts]
        )
    )
    return [
        tuple(row) for row in parsed_df.orderBy("msg_id").select(*columns).collect()
    ]


def parse_lines(spark, lines, *columns):
    return parse(spark, parsing.parse_lines, "access_lines", "log", lines, *columns)


def parse_requests(spark, requests):
    return parse(
        spark,
        parsing.parse_requests,
        "access_records",
        "request",
        requests,
        "fault",
        *EVENT_FIELDS,
    )


def parse_events(spark, payloads):
    return parse(
        spark,
        parsing.parse_event_messages,
        "event_messages",
        "payload",
        payloads,
        "fault",
        *EVENT_FIELDS,
    )


def mutations(rng, text, insertions, count=1500):
    """Yield copies of the text with a few random insertions, deletions or replacements."""
    for _ in range(count):
        mutated = text
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice(insertions)
                + mutated[pos + rng.choice([0, 0, 1, 1, 4]) :]
            )
        yield mutated


def test_line_variants(spark):
    cases = {
        LINE: FIELDS,
        f"host nginx: {LINE}": FIELDS,
        f"warning\n{LINE} 0.003\n": FIELDS,
        LINE.replace("+0800", "+0000"): FIELDS,
        LINE.replace("Mar", "mAR"): FIELDS,
        LINE.replace("Agent/1.0 (test)", ""): (*FIELDS[:7], "", FIELDS[8]),
        LINE.replace("Agent/1.0 (test)", " $1 \\ "): (
            *FIELDS[:7],
            " $1 \\ ",
            FIELDS[8],
        ),
        LINE.replace('"-"', '""'): PLACEHOLDER,
        LINE.replace("200 0", "200 -"): PLACEHOLDER,
        LINE.replace('"192.0.2.1"', '"192.0.2.1, 192.0.2.2"'): PLACEHOLDER,
        LINE.removesuffix(' "192.0.2.1"'): PLACEHOLDER,
        "": PLACEHOLDER,
        "x" * 2_000_000: PLACEHOLDER,
    }
    assert parse_lines(spark, cases, *LOG_FIELDS) == list(cases.values())


def test_lenient_parsing_accepts_common_variants_but_not_truncated_lines(spark):
    cases = {
        LINE: FIELDS,
        LINE.replace('0 "-"', '- ""'): (*FIELDS[:5], "-", "", *FIELDS[7:]),
        LINE.replace('"192.0.2.1"', '"192.0.2.1, 192.0.2.2"'): (
            *FIELDS[:8],
            "192.0.2.1, 192.0.2.2",
        ),
        LINE.removesuffix(' "192.0.2.1"'): (*FIELDS[:8], ""),
        LINE[:70]: PLACEHOLDER,
    }
    lenient_parser = partial(parsing.parse_lines, lenient=True)
    assert parse(
        spark, lenient_parser, "access_lines", "log", cases, *LOG_FIELDS
    ) == list(cases.values())


def test_null_lines_and_invalid_timestamps_are_rejected(spark):
    invalid_dates = ["31/Feb/2021", "5/Mar/2021", "25/March/2021", "25/Mar/+999999999"]
    lines = [
        None,
        LINE.replace("+0800", "local"),
        *[LINE.replace("25/Mar/2021", date) for date in invalid_dates],
    ]
    assert parse_lines(spark, lines, "fault") == [("null_line",)] + [("bad_time",)] * 5


@pytest.mark.parametrize(
    ("zone", "expected"),
    [
        (SITE_ZONE, 1616654856000),
        (Zone.of("+00:00"), 1616683656000),
        (None, 1616696256000),
    ],
)
def test_timestamp_uses_server_time_zone_or_logged_offset(spark, zone, expected):
    lines_df = make_dataframe(
        spark, "access_lines", [message(log=LINE.replace("+0800", "-0330"))]
    )
    assert collect_rows(decoding.structured_lines(lines_df, zone), "time_local") == [
        (expected,)
    ]


def reference_parse_line(line):
    pattern = r'(\S+) - (\S+) \[(\S+\s\S+)\] "(\S+\s\S+)\s\S+" (\d+) (\d+) "(\S+)" "([^"]*)" "(\S+)"'
    match = re.search(pattern, line, re.ASCII)
    if not match:
        return ("no_match", *PLACEHOLDER)
    try:
        if not re.fullmatch(
            r"\d\d/\w{3}/\d{4}:\d\d:\d\d:[0-5]\d [+-]((0\d|1[0-7])\d\d|1800)",
            match[3],
            re.ASCII,
        ):
            raise ValueError
        local_time = datetime.strptime(match[3], "%d/%b/%Y:%H:%M:%S %z").replace(
            tzinfo=None
        )
    except ValueError:
        return ("bad_time",)
    return (
        None,
        match[1],
        match[2],
        SITE_ZONE.millis(local_time.isoformat()),
        *match.groups()[3:],
    )


@fuzz_settings
@given(random_generators)
def test_fuzzed_lines_match_reference_parser(spark, rng):
    lines = list(
        mutations(rng, LINE, [*' \t\n\x0b"[]-7é😀\xa0', "", " - ", '" "', "] ", LINE])
    )
    for line, actual in zip(
        lines, parse_lines(spark, lines, "fault", *LOG_FIELDS), strict=True
    ):
        expected = reference_parse_line(line)
        assert actual[: len(expected)] == expected, line


def test_query_string_variants(spark):
    cases = {
        "POST /collect": EMPTY_QUERY_FIELDS,
        "POST /collect?": EMPTY_QUERY_FIELDS,
        "GET /?evt=pv": EMPTY_QUERY_FIELDS,
        "GET /search?q=1": {},
        "GET /c?evt=a&evt=b": {"evt": "b"},
        "GET /c?evt&app=": {"evt": "", "app": ""},
        "GET /c?url=a=b&app==x": {"url": "a", "app": ""},
        "GET /c?url=a%3Fx%3D1%26evt%3Dpv": {"url": "a?x", "evt": "pv"},
        "GET /c?evt=pv&url=a?app=z": {"app": "z"},
        "GET /c?action=a+b&url=%252F&app=%E4%B8%AD&uid=%E9": {
            "action": "a b",
            "url": "%2F",
            "app": "中",
            "uid": "\ufffd",
        },
        "GET /c?EVT=pv&&=x&uid=1&": {"uid": "1"},
    }
    assert parse_requests(spark, cases) == [
        (None, *map(params.get, EVENT_FIELDS)) for params in cases.values()
    ]


def test_malformed_requests_are_rejected(spark):
    cases = {
        None: "null_request",
        "GET /c?url=%zz": "bad_escape",
        "GET /c?url=%+1": "bad_escape",
        "GET /c?==&url=%": "bad_escape",
        "GET /c?=&evt=pv": "bad_parameter",
        "GET /c?evt=pv%26%3D%3D": "bad_parameter",
    }
    assert [fault for fault, *_ in parse_requests(spark, cases)] == list(cases.values())


def test_parameter_names_cannot_inject_sql(spark):
    with pytest.raises(ValueError, match="parameter name"):
        parsing.parse_requests(
            make_dataframe(spark, "access_records", []), ["a' || 'b"]
        )


def reference_parse_request(request):
    match = re.search(r"\S+ /\S+\?(\S+)", request, re.ASCII)
    if not match:
        return (None, *EMPTY_QUERY_FIELDS.values())
    if re.search("%(?![0-9a-fA-F]{2})", match[1]):
        return ("bad_escape",)
    params = unquote_plus(match[1]).split("&")
    if any(set(param) == {"="} for param in params):
        return ("bad_parameter",)
    return (
        None,
        *map(dict([*param.split("="), ""][:2] for param in params).get, EVENT_FIELDS),
    )


@fuzz_settings
@given(random_generators)
def test_fuzzed_requests_match_reference_parser(spark, rng):
    insertions = [
        *"&=?%+ /\n中",
        "",
        "&evt",
        "&url=",
        "%26",
        "%3D",
        "%0A",
        "%E9",
        " /x?",
    ]
    requests = list(
        mutations(
            rng, "POST /collect?app=shop&uid=ann&ts=17&url=a%2Fb&evt=pv", insertions
        )
    )
    for request, actual in zip(requests, parse_requests(spark, requests), strict=True):
        expected = reference_parse_request(request)
        assert actual[: len(expected)] == expected, request


def test_payload_must_be_a_single_valid_json_object(spark):
    payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        '""',
        "[]",
        '[{"evt":"pv"}]',
        "{'evt':'pv'}",
        '{"evt":"pv",}',
        '{"x":NaN}',
    ]
    payloads += [
        '{"evt":"pv"} x',
        "{}{}",
        "{},{}",
        '{}],"x":[{}',
        "{}]}",
        '{"evt":01}',
        '{"x":"a\tb"}',
        '{evt:"pv"}',
    ]
    payloads += [
        '{"evt":"pv"},{"_hitloom_seal":""}]} junk',
        '{"evt":"pv"}],"_hitloom_envelope":[{"evt":"x"}',
    ]
    assert parse_events(spark, payloads) == [("malformed", *[None] * 6)] * len(payloads)


def test_json_values_become_strings_and_duplicate_keys_keep_last_value(spark):
    payload = ' {"evt":"a","EVT":"b","app":"x","app":null,"uid":12,"ts":"\\u0031","x":{"url":"n"},"action":[true]}\n'
    assert parse_events(spark, [payload, "{ }"]) == [
        (None, "a", None, "12", "1", None, "[true]"),
        (None,) * 7,
    ]


@fuzz_settings
@given(random_generators)
def test_fuzzed_payloads_match_python_json_parser(spark, rng):
    insertions = [*'{}[],:"\\ \n7', "", "null", '"app":1,', "}{", '\\"']
    payloads = list(
        mutations(
            rng, '{"evt":"pv","x":{"app":[1,{}]},"app":"shop","ts":17}', insertions
        )
    )
    for payload, (fault, *values) in zip(
        payloads, parse_events(spark, payloads), strict=True
    ):
        try:
            expected = json.loads(payload, parse_int=str)
        except ValueError:
            expected = None
        assert (fault is None) == isinstance(expected, dict), payload
        for name, value in zip(EVENT_FIELDS, values):
            if fault is None and isinstance(expected.get(name), str | None):
                assert value == expected.get(name), payload


def test_log_time_must_be_a_64_bit_integer(spark):
    valid = {"17": 17, '"-17"': -17, "null": None, str(2**63 - 1): 2**63 - 1}
    invalid = ["1.0", "1e3", '""', '" 1"', "true", str(2**63)]
    payloads = [
        f'{{"time_local":{value},"status":200}}' for value in [*valid, *invalid]
    ]
    columns = ("fault", "time_local", "status")
    assert parse(
        spark,
        parsing.parse_log_messages,
        "parsed_log_messages",
        "payload",
        payloads,
        *columns,
    ) == [
        *[(None, timestamp, "200") for timestamp in valid.values()],
        *[("malformed", None, None)] * len(invalid),
    ]


def test_sql_functions_match_dataframe_operators(spark, awkward_dir):
    register_functions(spark)
    for table, sql_call, operator in [
        (
            "access_lines",
            "parse_access_log(log, to_millis(received_at))",
            decoding.structured_lines,
        ),
        ("access_records", "parse_beacon(request)", decoding.beacons),
    ]:
        df = read_table(spark, awkward_dir, table)
        statement = f"SELECT msg_id, it.* FROM (SELECT msg_id, {sql_call} AS it FROM {{rows}}) WHERE it IS NOT NULL"
        assert collect_rows(spark.sql(statement, rows=df)) == collect_rows(operator(df))


def test_sql_placeholder_defaults_to_current_timestamp(spark):
    register_functions(spark)
    is_now = F.expr(
        "parse_access_log('junk').time_local = to_millis(current_timestamp())"
    )
    assert collect_rows(spark.range(1).select(is_now)) == [(True,)]
