SELECT msg_id, evt, app, uid, ms AS ts, url, action, epoch_ms(ms + 28800000) AS event_time,
       CASE WHEN NOT is_object THEN 'malformed' WHEN coalesce(message_events.ts, '') = '' THEN 'no_ts'
            WHEN ms IS NULL THEN 'bad_ts' ELSE 'ok' END AS outcome
FROM message_events
