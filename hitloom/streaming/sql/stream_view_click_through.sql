WITH timely AS (SELECT DISTINCT * FROM visitor_events WHERE abs(ms - arrival_ms) <= 3600000)
SELECT seen.msg_id, seen.app, seen.uid, seen.url, seen.ms AS ts
FROM (FROM timely WHERE evt = 'pv') seen
ASOF JOIN (FROM timely WHERE evt = 'cli') click ON click.app = seen.app AND click.uid = seen.uid AND seen.ms <= click.ms
WHERE click.ms - seen.ms <= 60000
