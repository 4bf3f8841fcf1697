SELECT epoch_ms(arrival_ms + 28800000)::DATE AS day, delay_s, count(*) AS views,
       count(*) FILTER (minute_ms + 60000 <= high_mark - delay_s * 1000) AS late_views
FROM (
    SELECT evt, arrival_ms, minute_ms,
           max(ms) OVER (ORDER BY received_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM (SELECT DISTINCT * FROM timed_events WHERE ms <= arrival_ms + 60000)
), (VALUES (5), (60), (600), (3600)) AS delays (delay_s)
WHERE evt = 'pv' GROUP BY ALL
