SELECT DISTINCT evt, app, uid, ts, url, action FROM timed_events WHERE uid <> '' AND abs(ms - arrival_ms) <= 3600000
