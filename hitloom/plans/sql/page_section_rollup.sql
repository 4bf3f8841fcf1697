SELECT app, array_to_string(segments[:level], '/') AS section, level::INT AS depth, count(*) AS views,
       count(*) FILTER (level = len(segments)) AS own_views, count(DISTINCT nullif(uid, '')) AS visitors
FROM (
    SELECT *, generate_subscripts(segments, 1) AS level
    FROM (SELECT app, uid, [s FOR s IN string_split(split_part(url, '?', 1), '/') IF s <> ''] AS segments
          FROM tracked_events WHERE evt = 'pv' AND app <> '' AND url <> '')
)
GROUP BY 1, 2, 3
