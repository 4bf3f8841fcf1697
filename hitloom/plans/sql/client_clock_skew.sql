SELECT app, events, ahead, behind, skews[(events + 99) // 100] AS p01_ms, skews[(events + 1) // 2] AS median_ms,
       skews[(events * 99 + 99) // 100] AS p99_ms
FROM (
    SELECT app, count(*) AS events, count(*) FILTER (ms - time_local > 5000) AS ahead,
           count(*) FILTER (ms - time_local < -5000) AS behind, list_sort(list(ms - time_local)) AS skews
    FROM timed_records JOIN beacons USING (request) WHERE ms IS NOT NULL GROUP BY app
)
