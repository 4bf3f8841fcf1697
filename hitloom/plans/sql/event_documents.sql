SELECT msg_id, evt, app, uid, ms AS ts, url, action, epoch_ms(ms // 1000 * 1000 + 28800000) AS log_ts,
       'events-' || day AS index_name
FROM timed_events
