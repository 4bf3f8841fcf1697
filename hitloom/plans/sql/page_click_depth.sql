WITH RECURSIVE links AS (
    SELECT DISTINCT app, url, to_url FROM visits WHERE to_url IS NOT NULL
), reached (app, url, depth, parent_url) USING KEY (app, url) AS (
    SELECT DISTINCT app, url, 0, NULL::VARCHAR FROM visits WHERE url = 'home'
    UNION ALL
    SELECT app, to_url, min(depth) + 1, min(url) FROM reached JOIN links USING (app, url)
    WHERE NOT EXISTS (FROM recurring.reached known WHERE known.app = links.app AND known.url = links.to_url)
    GROUP BY app, to_url
)
SELECT * FROM (SELECT DISTINCT app, url FROM visits) LEFT JOIN reached USING (app, url)
