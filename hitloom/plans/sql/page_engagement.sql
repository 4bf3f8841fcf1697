SELECT app, url, count(*) AS views, count(*) FILTER (is_entry) AS entries, count(*) FILTER (to_url IS NULL) AS exits,
       count(*) FILTER (is_entry AND to_url IS NULL) AS bounces, avg(dwell_ms) AS mean_dwell_ms
FROM visits GROUP BY app, url
