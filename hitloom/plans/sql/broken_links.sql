SELECT path, count(*) FILTER (status = '404') AS misses, min(time_local) FILTER (status = '404') AS first_miss_ms,
       max(time_local) FILTER (status = '404') AS last_miss_ms,
       (SELECT http_referer FROM timed_records miss
        WHERE miss.path = hit.path AND miss.status = '404' AND http_referer NOT IN ('', '-')
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_referer,
       max(time_local) FILTER (status = '200') AS last_ok_ms
FROM timed_records hit WHERE path IS NOT NULL GROUP BY path HAVING misses > 0
