SELECT app, day, count(*) FILTER (evt = 'pv') AS views, count(*) FILTER (evt = 'cli') AS click_count,
       count(DISTINCT nullif(uid, '')) AS visitors,
       count(DISTINCT nullif(uid, '')) FILTER (day = first_day) AS new_visitors
FROM (SELECT *, min(day) OVER (PARTITION BY app, uid) AS first_day FROM timed_events WHERE app <> '')
GROUP BY app, day
