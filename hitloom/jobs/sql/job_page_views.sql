SELECT epoch_ms(minute_ms + 28800000) AS wStart, app, url, count(*) AS count, minute_ms AS ts,
       'page-views-' || wStart::DATE AS index_name
FROM (SELECT ms // 60000 * 60000 AS minute_ms, app, url FROM message_events WHERE evt = 'pv')
WHERE minute_ms + 60000 <= (SELECT max(ms) - 5000 FROM message_events)
GROUP BY minute_ms, app, url
