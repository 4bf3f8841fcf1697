SELECT day, params['utm_source'] AS utm_source, params['utm_medium'] AS utm_medium,
       params['utm_campaign'] AS utm_campaign, count(*) AS hits, count(DISTINCT client) AS client_count
FROM timed_records JOIN beacons USING (request) WHERE utm_source <> '' GROUP BY ALL
