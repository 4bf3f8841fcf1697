SELECT prefix || epoch_ms(ms + 28800000)::DATE AS index_name, count(*) AS documents,
       min(ms) AS min_ts, max(ms) AS max_ts, sum(views)::BIGINT AS views
FROM (
    SELECT 'access-log-' AS prefix, time_local AS ms, NULL AS views FROM lines WHERE line_outcome IN ('ok', 'no_match')
    UNION ALL
    SELECT 'events-', ms, NULL FROM line_events WHERE ms IS NOT NULL
    UNION ALL
    SELECT 'page-views-', ms // 60000 * 60000 AS minute_ms, count(*) FROM line_events
    WHERE evt = 'pv' AND minute_ms + 60000 <= (SELECT max(ms) - 5000 FROM line_events)
    GROUP BY minute_ms, app, url
)
GROUP BY index_name
