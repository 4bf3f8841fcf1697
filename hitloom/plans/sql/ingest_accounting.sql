SELECT day, count(*) AS lines,
       count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'unmatched') AS unmatched,
       count(*) FILTER (fate = 'no_query') AS no_query, count(*) FILTER (fate = 'no_ts') AS no_ts,
       count(*) FILTER (fate = 'bad_ts') AS bad_ts, count(*) FILTER (fate = 'indexed') AS indexed,
       count(*) FILTER (fate = 'indexed' AND evt = 'pv') AS page_views
FROM (
    SELECT epoch_ms(arrival_ms + 28800000)::DATE AS day, evt,
           CASE WHEN line_outcome IN ('null_line', 'bad_time') OR has_query IS NULL THEN 'rejected'
                WHEN line_outcome = 'no_match' THEN 'unmatched' WHEN NOT has_query THEN 'no_query'
                WHEN coalesce(ts, '') = '' THEN 'no_ts' WHEN ms IS NULL THEN 'bad_ts' ELSE 'indexed' END AS fate
    FROM lines LEFT JOIN beacons USING (request)
)
GROUP BY day
