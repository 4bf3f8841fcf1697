SELECT app, ms // 3600000 * 3600000 AS hour_ms,
       (row_number() OVER (PARTITION BY app, hour_ms ORDER BY count(*) DESC, url))::INT AS position,
       url, count(*) AS views
FROM timed_events WHERE evt = 'pv' AND app <> '' AND url <> '' AND abs(ms - arrival_ms) <= 3600000
GROUP BY app, hour_ms, url
QUALIFY position <= 5
