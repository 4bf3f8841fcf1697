SELECT app, uid, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS events,
       count(*) FILTER (evt = 'pv') AS views, count(*) FILTER (evt = 'cli') AS click_count,
       first(url ORDER BY ms, msg_id) FILTER (evt = 'pv' AND url <> '') AS entry_url,
       last(url ORDER BY ms, msg_id) FILTER (evt = 'pv' AND url <> '') AS exit_url
FROM (
    SELECT *, count(*) FILTER (gap >= 1800000) OVER (PARTITION BY app, uid ORDER BY ms, msg_id) AS session
    FROM (SELECT *, ms - lag(ms) OVER (PARTITION BY app, uid ORDER BY ms, msg_id) AS gap
          FROM (SELECT DISTINCT * FROM visitor_events))
)
GROUP BY app, uid, session
