-- Which documents share a request is left open, so there is no request_id here.
SELECT DISTINCT msg_id::VARCHAR AS doc_id, 'events-' || day AS index_name, evt, app, uid, ms AS ts, url, action,
       strftime(epoch_ms(ms + 28800000), '%Y-%m-%d %H:%M:%S') AS log_ts
FROM timed_events
