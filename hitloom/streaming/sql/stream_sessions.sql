WITH timely AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY app, uid ORDER BY ms) AS gap
    FROM visitor_events WHERE abs(ms - arrival_ms) <= 3600000
)
SELECT app, uid, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS events, count(*) FILTER (evt = 'pv') AS views
FROM (SELECT *, count(*) FILTER (gap >= 1800000) OVER (PARTITION BY app, uid ORDER BY ms) AS session FROM timely)
GROUP BY app, uid, session HAVING end_ms <= (SELECT max(ms) - 10800000 FROM timely)
