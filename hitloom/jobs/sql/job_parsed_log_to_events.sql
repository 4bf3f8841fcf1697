SELECT msg_id, evt, app, uid, ts, url, action, 'event-log' AS index_name
FROM message_logs JOIN beacons USING (request)
