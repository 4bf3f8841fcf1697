WITH RECURSIVE walk (moves, app, url, chance) AS (
    SELECT DISTINCT 0, app, url, (url = 'order/done')::DOUBLE FROM visits
    UNION ALL
    SELECT here.moves + 1, here.app, here.url, if(here.url = 'order/done', 1, avg(coalesce(there.chance, 0)))
    FROM walk here JOIN visits USING (app, url) LEFT JOIN walk there ON there.app = here.app AND there.url = to_url
    WHERE here.moves < 10 GROUP BY here.moves, here.app, here.url
)
SELECT app, url, chance FROM walk WHERE moves = 10
