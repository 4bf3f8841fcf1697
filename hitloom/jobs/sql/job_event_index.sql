SELECT msg_id, evt, app, uid, ms AS ts, url, action, epoch_ms(ms // 1000 * 1000 + 28800000) AS log_ts,
       'events-' || log_ts::DATE AS index_name
FROM message_events WHERE ms IS NOT NULL
