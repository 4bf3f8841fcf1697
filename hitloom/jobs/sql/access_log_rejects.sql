SELECT msg_id, log,
       CASE WHEN line_outcome <> 'ok' THEN line_outcome
            WHEN request NOT IN (SELECT request FROM request_queries) THEN 'bad_escape'
            ELSE 'bad_parameter' END AS reason
FROM lines WHERE line_outcome <> 'ok' OR request NOT IN (SELECT request FROM beacons)
