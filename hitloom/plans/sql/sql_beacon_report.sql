SELECT app, evt, status, count(*) AS beacons, count(DISTINCT nullif(uid, '')) AS visitors,
       min(time_local) AS first_ms, max(time_local) AS last_ms
FROM line_events WHERE evt <> '' GROUP BY ALL
