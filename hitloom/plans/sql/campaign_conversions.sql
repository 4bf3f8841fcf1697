WITH hits AS (
    SELECT DISTINCT msg_id, client, time_local, evt = 'pv' AND url = 'order/done' AS is_order,
           params['utm_source'] AS utm_source, params['utm_campaign'] AS utm_campaign
    FROM timed_records JOIN beacons USING (request) WHERE client IS NOT NULL
), pairs AS (
    SELECT touch.utm_source, touch.utm_campaign, count(*) OVER (PARTITION BY finish.msg_id) AS touches,
           row_number() OVER (PARTITION BY finish.msg_id ORDER BY touch.time_local, touch.msg_id) AS place
    FROM (FROM hits WHERE is_order) finish LEFT JOIN (FROM hits WHERE utm_source <> '') touch
        ON touch.client = finish.client AND finish.time_local - touch.time_local BETWEEN 0 AND 604800000
)
SELECT utm_source, utm_campaign, count(*) FILTER (place = 1) AS first_touch,
       count(*) FILTER (place = touches) AS last_touch, sum(1 / touches) AS even_share
FROM pairs GROUP BY ALL
