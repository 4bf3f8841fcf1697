SELECT msg_id, evt, app, uid, ts, url, action FROM records JOIN beacons USING (request)
