SELECT app, (row_number() OVER (PARTITION BY app ORDER BY count(*) DESC, path))::INT AS position, path,
       count(*) AS sessions
FROM (
    SELECT app, list(url ORDER BY ms, msg_id)[:4] AS path
    FROM (SELECT *, count(*) FILTER (is_entry) OVER journey AS session, lag(url) OVER journey AS from_url
          FROM visits WINDOW journey AS (PARTITION BY app, uid ORDER BY ms, msg_id))
    WHERE is_entry OR url <> from_url GROUP BY app, uid, session
)
GROUP BY app, path
QUALIFY position <= 20
