SELECT app, uid, min(ms) AS first_ms, max(ms) AS last_ms, count(*) FILTER (evt = 'pv') AS views,
       count(*) FILTER (evt = 'cli') AS click_count,
       last(url ORDER BY ms, msg_id) FILTER (evt = 'pv' AND url <> '') AS last_url
FROM visitor_events GROUP BY app, uid
