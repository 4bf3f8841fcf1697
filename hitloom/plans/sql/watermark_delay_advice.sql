SELECT day, views, delays[(views * 90 + 99) // 100] AS keeps_90_s, delays[(views * 95 + 99) // 100] AS keeps_95_s,
       delays[(views * 99 + 99) // 100] AS keeps_99_s, delays[views] AS keeps_100_s
FROM (
    SELECT epoch_ms(arrival_ms + 28800000)::DATE AS day, count(*) AS views,
           list_sort(list(if(high_mark >= minute_end, (high_mark - minute_end) // 1000 + 1, 0))) AS delays
    FROM (
        SELECT evt, arrival_ms, minute_ms + 60000 AS minute_end,
               max(ms) OVER (ORDER BY received_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
        FROM (SELECT DISTINCT * FROM timed_events WHERE ms <= arrival_ms + 60000)
    )
    WHERE evt = 'pv' GROUP BY ALL
)
