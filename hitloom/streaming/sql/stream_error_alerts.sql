SELECT time_local // 300000 * 300000 AS start_ms, count(*) AS requests,
       count(*) FILTER (status SIMILAR TO '5\d\d') AS errors
FROM lines WHERE line_outcome = 'ok' AND abs(time_local - arrival_ms) <= 3600000
GROUP BY start_ms HAVING errors >= 2 AND errors * 10 >= requests
