SELECT evt, app, uid, ts, url, action FROM line_events
