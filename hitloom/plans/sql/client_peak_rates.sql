SELECT client, count(*) AS requests, count(*) FILTER (status = '404') AS not_found, max(busy) AS peak_requests,
       first(time_local ORDER BY busy DESC, time_local) AS peak_ms
FROM (SELECT *, count(*) OVER (PARTITION BY client ORDER BY time_local RANGE 59999 PRECEDING) AS busy
      FROM (SELECT DISTINCT * FROM timed_records WHERE client IS NOT NULL))
GROUP BY client
