SELECT app, minute_ms + 60000 * ahead AS end_ms, count(DISTINCT uid) AS visitors, count(*) AS events
FROM visitor_events, range(1, 6) AS minutes (ahead) WHERE abs(ms - arrival_ms) <= 3600000 GROUP BY ALL
