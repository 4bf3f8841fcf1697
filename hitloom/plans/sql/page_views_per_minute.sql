SELECT epoch_ms(minute_ms + 28800000) AS wStart, app, url, count(*) AS count, minute_ms AS ts,
       'page-views-' || day AS index_name
FROM timed_events WHERE evt = 'pv' GROUP BY minute_ms, day, app, url
