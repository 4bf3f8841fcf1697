SELECT min(minute_ms) AS start_ms, max(minute_ms) + 60000 AS end_ms, sum(hits)::BIGINT AS requests,
       sum(failures)::BIGINT AS errors, max(failures) AS peak_errors
FROM (
    SELECT minute_ms, count(*) AS hits, count(*) FILTER (status LIKE '5%') AS failures,
           minute_ms // 60000 - row_number() OVER (ORDER BY minute_ms) AS run
    FROM timed_records WHERE status SIMILAR TO '\d{3}' GROUP BY minute_ms HAVING failures >= 2 AND failures * 5 >= hits
)
GROUP BY run
