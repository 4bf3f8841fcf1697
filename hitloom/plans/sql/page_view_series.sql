WITH counted AS (
    SELECT app, ms // 900000 * 900000 AS bucket_ms, count(*) AS seen FROM timed_events
    WHERE evt = 'pv' AND app <> '' AND abs(ms - arrival_ms) <= 86400000 GROUP BY ALL
)
SELECT app, bucket_ms, coalesce(seen, 0) AS views,
       avg(views) OVER (PARTITION BY app ORDER BY bucket_ms ROWS 3 PRECEDING) AS hour_mean,
       lag(views, 96) OVER (PARTITION BY app ORDER BY bucket_ms) AS day_before
FROM (SELECT app, unnest(generate_series(min(bucket_ms), max(bucket_ms), 900000)) AS bucket_ms
      FROM counted GROUP BY app)
LEFT JOIN counted USING (app, bucket_ms)
