WITH viewed AS (
    SELECT DISTINCT (app, uid) AS basket, url FROM tracked_events
    WHERE evt = 'pv' AND app <> '' AND uid <> '' AND url <> ''
), items AS (
    SELECT *, count(DISTINCT basket) OVER () AS total, count(*) OVER (PARTITION BY url) AS holders,
           holders / total AS alone
    FROM viewed QUALIFY holders >= 2 AND holders * 50 >= total
), held AS (
    SELECT [a.url, b.url] AS urls, a.total, a.alone * b.alone AS by_chance
    FROM items a JOIN items b USING (basket) WHERE a.url < b.url
    UNION ALL
    SELECT [a.url, b.url, c.url], a.total, a.alone * b.alone * c.alone
    FROM items a JOIN items b USING (basket) JOIN items c USING (basket) WHERE a.url < b.url AND b.url < c.url
)
SELECT urls, count(*) AS baskets, baskets / total AS support, support / by_chance AS lift
FROM held GROUP BY urls, total, by_chance HAVING baskets >= 2 AND baskets * 50 >= total
