SELECT epoch_ms(arrival_ms + 28800000)::DATE AS day, key AS field,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(type)
            ELSE 'number' END AS json_type,
       count(*) AS messages, min(msg_id) AS first_msg_id,
       key IN ('evt', 'app', 'uid', 'ts', 'url', 'action') AS declared
FROM members JOIN message_events USING (msg_id) WHERE topic = 'events' GROUP BY ALL
