"""Entry points that run each report with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.operators import documents
from hitloom.operators.events import count_views_per_minute, get_timestamped_events
from hitloom.operators.sessions import sessions
from hitloom.plans import (
    audience,
    content,
    conversions,
    decoding,
    delivery,
    estimates,
    journeys,
    navigation,
    traffic,
)
from hitloom.schemas import ACCESS_DOCUMENT, EVENT_DOCUMENT
from hitloom.sources.tables import read_table
from hitloom.workspace import materialize


def access_log_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw access log lines into the nine log fields."""
    return decoding.structured_lines(read_table(spark, data_dir, "access_lines"))


def access_log_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid hits from lines that do not match the strict log format."""
    return decoding.recover_unmatched_lines(read_table(spark, data_dir, "access_lines"))


def access_log_true_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw log timestamps using the time zone offset in each line."""
    return decoding.audit_timezone_offsets(read_table(spark, data_dir, "access_lines"))


def beacon_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tracking event from each logged request."""
    return decoding.beacons(read_table(spark, data_dir, "access_records"))


def access_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored log records to documents for the daily log indices."""
    documents_df = documents.to_stored_access_documents(
        read_table(spark, data_dir, "access_records")
    )
    return documents_df.select(*ACCESS_DOCUMENT.names, "index_name")


def event_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored events that have a timestamp to documents for the daily event indices."""
    documents_df = documents.to_event_documents(
        get_timestamped_events(read_table(spark, data_dir, "tracked_events"))
    )
    return documents_df.select(*EVENT_DOCUMENT.names, "index_name")


def page_views_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per minute, app and URL, as documents for the daily page-view indices."""
    return documents.to_page_view_documents(
        count_views_per_minute(read_table(spark, data_dir, "tracked_events"))
    )


def request_query_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the query parameters of each path."""
    return decoding.query_parameters(read_table(spark, data_dir, "access_records"))


def event_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode event messages into typed rows with a validation status."""
    return decoding.decoded_events(read_table(spark, data_dir, "event_messages"))


def parsed_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode structured log messages into typed rows with a validation status."""
    return decoding.decoded_logs(read_table(spark, data_dir, "parsed_log_messages"))


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and types that producers send each day."""
    return decoding.schema_drift(read_table(spark, data_dir, "event_messages"))


def sql_beacon_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per app, event type and status using SQL."""
    return decoding.beacon_report(read_table(spark, data_dir, "access_lines"))


def ingest_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily raw line counts by ingestion outcome."""
    return decoding.reconcile_line_counts(read_table(spark, data_dir, "access_lines"))


def late_view_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late page views that would be dropped at several watermark delays."""
    return delivery.late_views(read_table(spark, data_dir, "tracked_events"))


def watermark_delay_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the watermark delays needed to retain most or all of each day's page views."""
    return delivery.required_watermark_delays(
        read_table(spark, data_dir, "tracked_events")
    )


def shard_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long log lines take to reach the broker, per shard and hour."""
    return delivery.delivery_lag(read_table(spark, data_dir, "access_lines"))


def shard_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find idle periods in each shard of the event topic."""
    return delivery.idle_gaps(read_table(spark, data_dir, "event_messages"))


def client_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure clock skew between each app's clients and the server."""
    return delivery.clock_skew(read_table(spark, data_dir, "access_records"))


def event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tracked events by removing resends and replays."""
    return delivery.deduplicate_events(read_table(spark, data_dir, "tracked_events"))


def traffic_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute traffic metrics for the server dashboard."""
    return traffic.per_minute(read_table(spark, data_dir, "access_records"))


def top_routes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 routes by request count."""
    return traffic.top_routes(read_table(spark, data_dir, "access_records"))


def error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive minutes with a high server error rate."""
    return traffic.outages(read_table(spark, data_dir, "access_records"))


def client_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's peak request count in a 60-second sliding window."""
    return traffic.peak_rates(read_table(spark, data_dir, "access_records"))


def referer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests per referer host."""
    return traffic.referers(read_table(spark, data_dir, "access_records"))


def user_agent_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by user agent product and major version."""
    return traffic.user_agents(read_table(spark, data_dir, "access_records"))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the paths that return 404."""
    return traffic.missing_paths(read_table(spark, data_dir, "access_records"))


def campaign_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders to campaigns using first-touch, last-touch and linear models."""
    return conversions.campaign_attribution(
        read_table(spark, data_dir, "access_records")
    )


def campaign_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily hits and distinct clients per campaign."""
    return traffic.campaigns(read_table(spark, data_dir, "access_records"))


def page_view_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly and daily page views per page, per app and overall."""
    return content.rollups(read_table(spark, data_dir, "tracked_events"))


def page_view_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled 15-minute time series of each app's page views."""
    return content.page_view_time_series(read_table(spark, data_dir, "tracked_events"))


def page_view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each app's per-minute page views."""
    return content.detect_spikes(read_table(spark, data_dir, "tracked_events"))


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 pages with the largest increase in views per app and day."""
    return content.trending(read_table(spark, data_dir, "tracked_events"))


def page_section_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views and visitors through each app's URL hierarchy."""
    return content.section_rollups(read_table(spark, data_dir, "tracked_events"))


def daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each app's daily views, clicks, visitors and new visitors."""
    return audience.daily_audience(read_table(spark, data_dir, "tracked_events"))


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each app's daily and weekly active visitors."""
    return audience.rolling_active(read_table(spark, data_dir, "tracked_events"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the first-time visitors who return on later days."""
    return audience.retention(read_table(spark, data_dir, "tracked_events"))


def peak_online_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent visitors per app and day."""
    return audience.peak_concurrent_visitors(
        read_table(spark, data_dir, "tracked_events")
    )


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visitor IDs by shared client addresses."""
    return audience.identity_groups(read_table(spark, data_dir, "access_records"))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's events with a 30-minute inactivity timeout."""
    return sessions(read_table(spark, data_dir, "tracked_events"))


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries, exits, bounces and time on page."""
    return journeys.engagement(read_table(spark, data_dir, "tracked_events"))


def top_entry_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's 20 most common session entry paths."""
    return journeys.entry_paths(read_table(spark, data_dir, "tracked_events"))


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to the page where it occurred."""
    return journeys.attributed_clicks(read_table(spark, data_dir, "tracked_events"))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors who complete each checkout step within an hour."""
    return journeys.funnel(read_table(spark, data_dir, "tracked_events"))


def frequent_page_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs and triples of pages frequently viewed by the same visitors."""
    return journeys.page_sets(read_table(spark, data_dir, "tracked_events"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of page-to-page transitions."""
    return navigation.transitions(read_table(spark, data_dir, "tracked_events"))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's centrality within its app."""
    return navigation.centrality(read_table(spark, data_dir, "tracked_events"))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from its app's home page."""
    return navigation.click_depths(read_table(spark, data_dir, "tracked_events"))


def page_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that each page leads to a completed order."""
    return navigation.conversion_probabilities(
        read_table(spark, data_dir, "tracked_events")
    )


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each app's unique visitors by day, week and overall from materialized daily sketches."""
    sketches = estimates.daily_visitor_sketches(
        read_table(spark, data_dir, "tracked_events")
    )
    return estimates.unique_visitors(materialize(sketches, "visitor-sketches"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the visitor overlap for each pair of apps."""
    return estimates.audience_overlap(read_table(spark, data_dir, "tracked_events"))


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clients that send at least 0.5% of all requests."""
    return estimates.heavy_hitter_clients(read_table(spark, data_dir, "access_records"))


def approx_response_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response size quantiles per day and status class."""
    return estimates.response_size_quantiles(
        read_table(spark, data_dir, "access_records")
    )


def visitor_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events for a deterministic 10% sample of visitors."""
    return estimates.sample_visitors(read_table(spark, data_dir, "tracked_events"))
