SELECT app, url AS from_url, to_url, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY app, url) AS probability
FROM visits WHERE to_url IS NOT NULL GROUP BY app, url, to_url
