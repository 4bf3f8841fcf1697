SELECT click.msg_id, click.app, click.action,
       CASE WHEN click.ms - seen.ms < 1800000 THEN seen.msg_id END AS view_msg_id,
       CASE WHEN click.ms - seen.ms < 1800000 THEN seen.url END AS page_url,
       CASE WHEN click.ms - seen.ms < 1800000 THEN click.ms - seen.ms END AS delay_ms
FROM (SELECT DISTINCT * FROM visitor_events WHERE evt = 'cli') click
ASOF LEFT JOIN (SELECT app, uid, ms, max(msg_id) AS msg_id, arg_max(url, msg_id) AS url FROM visits GROUP BY ALL) seen
    ON click.app = seen.app AND click.uid = seen.uid AND click.ms >= seen.ms
