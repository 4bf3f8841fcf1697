WITH counted AS (
    SELECT app, url, day, count(*) AS views FROM timed_events WHERE evt = 'pv' AND app <> '' AND url <> '' GROUP BY ALL
)
SELECT app, day, (row_number() OVER (PARTITION BY app, day ORDER BY views - previous_views DESC, url))::INT AS position,
       url, views, previous_views
FROM (SELECT today.*, coalesce(yesterday.views, 0) AS previous_views
      FROM counted today LEFT JOIN counted yesterday
        ON (yesterday.app, yesterday.url, yesterday.day + 1) = (today.app, today.url, today.day))
WHERE views > previous_views
QUALIFY position <= 10
