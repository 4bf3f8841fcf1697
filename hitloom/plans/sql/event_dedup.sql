SELECT first(msg_id ORDER BY received_at, msg_id) AS msg_id, evt, app, uid, ts, url, action,
       count(*) AS copies, count(DISTINCT msg_id) AS messages
FROM timed_events WHERE uid <> '' GROUP BY ALL
