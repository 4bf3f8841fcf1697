"""Report tests with hand-computed results for exact boundaries, ties, midnight, and null versus empty values.

Addresses, hosts and user agents are synthetic. Times are millisecond offsets from noon on 1 March.
"""

from datetime import date, datetime

import pytest

from hitloom.functions.clock import DAY, HOUR, MINUTE, SECOND
from hitloom.plans import queries
from tests.compare import assert_same_rows, collect_rows
from tests.samples import NOON, event, message, write_tables

FIRST = date(2024, 3, 1)
SECOND_DAY = date(2024, 3, 2)
MIDNIGHT = 12 * HOUR
GAP = 30 * MINUTE


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, rows, expected):
        tables = dict.fromkeys(
            ["tracked_events", "access_records", "event_messages"], rows
        )
        assert_same_rows(
            collect_rows(query(spark, write_tables(tmp_path, **tables)).drop("app")),
            expected,
        )

    return assert_query_result


def make_access_record(offset, request="GET /", status="200", **fields):
    defaults = {
        "time_local": NOON + offset,
        "request": request,
        "status": status,
        "remote_addr": "a",
    }
    return message(NOON + offset, **defaults | fields)


def test_sessions_split_at_30_minute_gap_but_not_at_midnight(check):
    start = MIDNIGHT - 1
    first = event(start, url="")
    rows = [
        first,
        first,
        event(start, url="b"),
        event(start, url="a"),
        event(start + GAP - 1, "cli"),
    ]
    last = NOON + start + 2 * GAP - 1
    expected = [
        ("ann", NOON + start, last - GAP, 4, 3, 1, "b", "a"),
        ("ann", last, last, 1, 0, 0, None, None),
    ]
    check(queries.visitor_sessions, [*rows, event(last - NOON, "PV")], expected)


def test_page_transitions_require_gap_under_30_minutes_and_include_reloads(check):
    rows = [
        event(0, url="a"),
        event(0, url="a"),
        event(GAP - 1, url="b"),
        event(2 * GAP - 1, url="a"),
    ]
    check(queries.page_transitions, rows, [("a", "a", 1, 0.5), ("a", "b", 1, 0.5)])
    check(
        queries.page_engagement,
        rows,
        [("a", 3, 2, 1, 1, (GAP - 1) / 2), ("b", 1, 0, 1, 0, None)],
    )
    check(queries.top_entry_paths, rows, [(1, ["a"], 1), (2, ["a", "b"], 1)])


def test_funnel_counts_any_strictly_ordered_attempt_within_one_hour_inclusive(check):
    def make_attempt(uid, cart, checkout, submit, done):
        views = {"order/cart": cart, "order/checkout": checkout, "order/done": done}
        return [event(submit, "cli", uid=uid, action="submitOrder")] + [
            event(offset, url=url, uid=uid) for url, offset in views.items()
        ]

    rows = (
        make_attempt("in time", 0, 1, 2, HOUR)
        + make_attempt("slow", 0, 1, 2, HOUR + 1)
        + make_attempt("tied", 0, 0, 1, 2)
    )
    rows += [
        event(-DAY, url="order/cart", uid="again"),
        *make_attempt("again", 0, 1, 2, 3),
    ]
    check(
        queries.checkout_funnel,
        rows,
        [(1, 4, 1.0), (2, 3, 0.75), (3, 3, 0.75), (4, 2, 0.5)],
    )


def test_click_is_attributed_to_latest_view_under_30_minutes_earlier(check):
    clicks = [event(offset, "cli") for offset in (-1, 0, GAP - 1, GAP)]
    views = [event(0, url="b"), event(0, url="a"), event(1, url="")]
    matches = [
        (None, None, None),
        (views[1]["msg_id"], "a", 0),
        (views[1]["msg_id"], "a", GAP - 1),
        (None, None, None),
    ]
    expected = [(click["msg_id"], None, *view) for click, view in zip(clicks, matches)]
    check(queries.click_attribution, clicks + views, expected)


def test_day_boundary_is_local_midnight(check):
    rows = [
        event(MIDNIGHT - 1),
        event(MIDNIGHT, "cli"),
        event(0, uid="bo"),
        event(MIDNIGHT, uid=""),
        event(0, app=""),
    ]
    check(queries.daily_visitors, rows, [(FIRST, 2, 0, 2, 2), (SECOND_DAY, 1, 1, 1, 0)])
    late_events = [event(0, uid="cy", arrival=DAY), event(0, uid="di", arrival=DAY + 1)]
    check(
        queries.retention_cohorts,
        rows + late_events,
        [(FIRST, 0, 3, 3, 1.0), (FIRST, 1, 3, 1, 1 / 3)],
    )


def test_rolling_week_covers_current_and_previous_six_days(check):
    rows = [event(0), event(6 * DAY, uid="bo"), event(7 * DAY, uid="bo")]
    expected = [
        (FIRST, 1, 1, 1.0),
        (date(2024, 3, 7), 1, 2, 0.5),
        (date(2024, 3, 8), 1, 1, 1.0),
    ]
    check(queries.rolling_active_visitors, rows, expected)


def test_online_status_expires_after_five_minutes_and_spans_midnight(check):
    rows = [event(0), event(1), event(5 * MINUTE + 1, uid="bo"), event(MIDNIGHT - 1)]
    check(
        queries.peak_online_visitors,
        rows,
        [(FIRST, 1, NOON), (SECOND_DAY, 1, NOON + MIDNIGHT)],
    )


def test_view_is_late_once_watermark_reaches_window_end(check):
    event_specs = [
        (65 * SECOND - 1, "cli"),
        (0, "pv"),
        (65 * SECOND, "cli"),
        (0, "pv"),
        (2 * MINUTE, "cli"),
        (0, "pv"),
    ]
    rows = [event(DAY, arrival=0)] + [
        event(offset, evt, arrival=HOUR) for offset, evt in event_specs
    ]
    check(
        queries.late_view_audit,
        rows,
        [(FIRST, 5, 3, 2), (FIRST, 60, 3, 1), (FIRST, 600, 3, 0), (FIRST, 3600, 3, 0)],
    )


def test_shard_gap_over_ten_seconds_is_idle_even_across_midnight(check):
    rows = [message(NOON + MIDNIGHT + offset) for offset in (-10_001, -1, 10_000)]
    check(
        queries.shard_idle_gaps,
        rows,
        [(0, FIRST, 2, 0, 0, 10_000), (0, SECOND_DAY, 1, 1, 10_001, 10_001)],
    )


def test_clock_skew_counts_above_five_seconds_and_uses_nearest_rank_percentiles(check):
    rows = [
        make_access_record(0, f"GET /c?ts={NOON + skew}")
        for skew in (-5_001, -5_000, 5_000, 5_001)
    ]
    check(queries.client_clock_skew, rows, [(4, 1, 1, -5_001, -5_000, 5_001)])


def test_deduplication_keeps_earliest_message_and_distinguishes_null_from_empty(check):
    later = event(0, url=None, arrival=9)
    earlier = event(0, url=None)
    empty = event(0, url="")
    key_fields = ("pv", "ann", str(NOON))
    expected = [
        (earlier["msg_id"], *key_fields, None, None, 3, 2),
        (empty["msg_id"], *key_fields, "", None, 1, 1),
    ]
    check(queries.event_dedup, [later, later, earlier, empty], expected)


def test_rollups_distinguish_null_and_empty_pages_from_totals(check):
    groups = [
        ("page", None, 2, 1),
        ("page", "", 1, 1),
        ("app", None, 3, 2),
        ("all", None, 3, 2),
    ]
    periods = {"hour": datetime(2024, 3, 1, 12), "day": datetime(2024, 3, 1)}
    expected = [
        (grain, scope, start, *rest)
        for grain, start in periods.items()
        for scope, *rest in groups
    ]
    check(
        queries.page_view_rollups,
        [event(MINUTE - 1, url=None), event(MINUTE, url=None), event(0, url="")],
        expected,
    )


def test_time_series_fills_empty_15_minute_buckets(check):
    buckets = [(2, 2.0), (0, 1.0), (0, 2 / 3), (0, 0.5), (1, 0.25)]
    expected = [
        (NOON + index * 15 * MINUTE, *bucket, None)
        for index, bucket in enumerate(buckets)
    ]
    check(
        queries.page_view_series,
        [event(0), event(15 * MINUTE - 1), event(HOUR)],
        expected,
    )


def test_spike_must_exceed_four_times_trailing_hour_average(check):
    rows = [event(0, url=None)] * 75 + [
        event(offset, url=url) for offset in (HOUR, HOUR + MINUTE) for url in "bbaac"
    ]
    check(
        queries.page_view_spikes,
        rows,
        [(NOON, 75, 0, None), (NOON + HOUR + MINUTE, 5, 5, "a")],
    )


def test_trending_pages_require_growth_and_break_ties_by_url(check):
    rows = [event(0, url=url) for url in "ba"] + [
        event(MIDNIGHT, url=url) for url in "abbZ"
    ]
    expected = [
        (FIRST, 1, "a", 1, 0),
        (FIRST, 2, "b", 1, 0),
        (SECOND_DAY, 1, "Z", 1, 0),
        (SECOND_DAY, 2, "b", 2, 1),
    ]
    check(queries.trending_pages, rows, expected)


def test_sections_ignore_empty_segments_and_query_strings(check):
    rows = [event(0, url="/a//b?c/d"), event(0, url="a", uid=""), event(0, url="/?a")]
    check(queries.page_section_rollup, rows, [("a", 1, 2, 1, 1), ("a/b", 2, 1, 1, 1)])


def test_frequent_page_sets_require_min_support_of_two_baskets(check):
    rows = [
        event(0, url=url, uid=urls) for urls in ("abb", "bac", "a", "d") for url in urls
    ]
    check(queries.frequent_page_sets, rows, [(["a", "b"], 2, 0.5, 4 / 3)])


def test_invalid_status_counts_as_other_and_invalid_size_as_zero(check):
    rows = [
        make_access_record(0, body_bytes_sent="7", http_x_forwarded_for="b, a"),
        make_access_record(
            1, status="2000", body_bytes_sent="-", http_x_forwarded_for="-"
        ),
        make_access_record(
            MINUTE - 1, status=None, body_bytes_sent="9" * 13, remote_addr=""
        ),
    ]
    check(
        queries.traffic_per_minute,
        rows,
        [(datetime(2024, 3, 1, 12), 3, 1, 0, 0, 0, 2, 7, 2)],
    )


def test_top_routes_normalize_numeric_ids_and_break_ties_by_route_then_method(check):
    rows = [
        make_access_record(0, "GET /a/1/22?x", "503"),
        make_access_record(0, "GET /a/3/4"),
    ]
    rows += [
        make_access_record(0, request) for request in ("PUT /1a", "GET /b", "GET /1a")
    ]
    routes = [
        ("GET", "/a/:id/:id", 2, 1),
        ("GET", "/1a", 1, 0),
        ("PUT", "/1a", 1, 0),
        ("GET", "/b", 1, 0),
    ]
    check(
        queries.top_routes_daily,
        rows,
        [(FIRST, rank, *route) for rank, route in enumerate(routes, 1)],
    )


def test_error_episode_requires_20_percent_errors_spans_midnight_and_ends_at_empty_minute(
    check,
):
    ok_counts = {-1: 8, 0: 0, 2: 0, 3: 9}
    rows = [
        make_access_record(MIDNIGHT + minute * MINUTE, status=status)
        for minute in ok_counts
        for status in ["500"] * 2 + ["200"] * ok_counts[minute]
    ]
    start = NOON + MIDNIGHT
    expected = [
        (start - MINUTE, start + MINUTE, 12, 4, 2),
        (start + 2 * MINUTE, start + 3 * MINUTE, 2, 2, 2),
    ]
    check(queries.error_episodes, rows, expected)


def test_peak_rate_window_excludes_requests_exactly_one_minute_old(check):
    rows = [
        make_access_record(0),
        make_access_record(MINUTE, status="404"),
        make_access_record(MINUTE),
        make_access_record(2 * MINUTE),
        make_access_record(3 * MINUTE - 1),
    ]
    check(queries.client_peak_rates, rows + rows, [("a", 5, 1, 2, NOON + MINUTE)])


def test_missing_referer_hosts_and_user_agent_names_use_fallback_labels(check):
    headers = [
        ("HTTP://A.invalid:80/x", "Bot/12.3"),
        ("https://", "Bot 1/2"),
        ("-", "/1"),
        (None, None),
    ]
    rows = [
        make_access_record(0, http_referer=referer, http_user_agent=agent)
        for referer, agent in headers
    ] + [make_access_record(0, "")]
    hosts = [
        (FIRST, "a.invalid", 1, 0.25),
        (FIRST, "(other)", 1, 0.25),
        (FIRST, "(direct)", 2, 0.5),
    ]
    check(queries.referer_hosts, rows, hosts)
    agents = [("Bot", "12"), ("Bot", None), ("(none)", "1"), ("(none)", None)]
    check(queries.user_agent_share, rows, [(*agent, 1, 0.25, 1) for agent in agents])


def test_broken_links_report_most_frequent_non_placeholder_referer(check):
    rows = [
        make_access_record(offset, "GET /x?y", "404", http_referer=referer)
        for offset, referer in enumerate("--ba")
    ] + [make_access_record(-5, "PUT /x")]
    check(queries.broken_links, rows, [("/x", 4, NOON, NOON + 3, "a", NOON - 5)])


def test_campaign_parameters_are_decoded_and_missing_differs_from_empty(check):
    rows = [
        make_access_record(0, f"GET /p?utm_source={suffix}")
        for suffix in ("a+b", "a%20b", "a+b&utm_medium=", "")
    ]
    check(
        queries.campaign_traffic,
        rows,
        [(FIRST, "a b", None, None, 2, 1), (FIRST, "a b", "", None, 1, 1)],
    )


def test_conversion_attribution_uses_inclusive_seven_day_lookback(check):
    order = "GET /c?evt=pv&url=order/done"
    touchpoints = [
        (-7 * DAY - 1, "old"),
        (-7 * DAY, "a"),
        (0, "b"),
        (0, "c"),
        (2, "after"),
    ]
    rows = [
        make_access_record(0, order),
        make_access_record(1, order),
        make_access_record(0, order, remote_addr="other"),
    ]
    rows += [
        make_access_record(offset, f"GET /p?utm_source={source}")
        for offset, source in touchpoints
    ]
    expected = [
        ("a", None, 1, 0, 1 / 3),
        ("b", None, 1, 0, 5 / 6),
        ("c", None, 0, 2, 5 / 6),
        (None, None, 1, 1, 1.0),
    ]
    check(queries.campaign_conversions, rows + rows, expected)


def test_records_without_valid_timestamp_use_undated_index(spark, tmp_path):
    records = [message(time_local=ts) for ts in (None, -1, 10**13, NOON)]
    documents_df = queries.access_documents(
        spark, write_tables(tmp_path, access_records=records)
    )
    expected = [(ts, "access-log-undated") for ts in (None, -1, 10**13)] + [
        (NOON, "access-log-2024-03-01")
    ]
    assert_same_rows(collect_rows(documents_df, "ts", "index_name"), expected)
