SELECT app, minute_ms, sum(seen)::BIGINT AS views,
       coalesce(sum(sum(seen)) OVER (
           PARTITION BY app ORDER BY minute_ms RANGE BETWEEN 3600000 PRECEDING AND 60000 PRECEDING
       ), 0)::BIGINT AS hour_views,
       first(url ORDER BY seen DESC, url) FILTER (url <> '') AS top_url
FROM (SELECT app, minute_ms, url, count(*) AS seen FROM timed_events WHERE evt = 'pv' AND app <> '' GROUP BY ALL)
GROUP BY app, minute_ms
QUALIFY views >= 5 AND 15 * views > hour_views
