SELECT ms // 60000 * 60000 AS minute_ms, app, action, count(*) AS click_count
FROM message_events WHERE evt = 'cli' AND abs(ms - arrival_ms) <= 3600000 GROUP BY ALL
