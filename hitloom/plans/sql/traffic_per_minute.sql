SELECT epoch_ms(minute_ms + 28800000) AS minute_start, count(*) AS requests,
       count(*) FILTER (status SIMILAR TO '2\d\d') AS status_2xx,
       count(*) FILTER (status SIMILAR TO '3\d\d') AS status_3xx,
       count(*) FILTER (status SIMILAR TO '4\d\d') AS status_4xx,
       count(*) FILTER (status SIMILAR TO '5\d\d') AS status_5xx,
       requests - status_2xx - status_3xx - status_4xx - status_5xx AS status_other,
       sum(if(body_bytes_sent SIMILAR TO '\d{1,12}', try_cast(body_bytes_sent AS BIGINT), 0))::BIGINT AS bytes_sent,
       count(DISTINCT client) AS client_count
FROM timed_records GROUP BY minute_ms
