-- The tables decoded and dated in UTC+8, as common table expressions for the queries' statements.
WITH matched_lines AS (
    SELECT msg_id, log, epoch_ms(received_at) AS arrival_ms,
           regexp_extract(
               log,
               '(\S+) - (\S+) \[(\S+\s\S+)\] "(\S+\s\S+)\s\S+" (\d+) (\d+) "(\S+)" "([^"]*)" "(\S+)"',
               ['remote_addr', 'remote_user', 'time_text', 'request', 'status', 'body_bytes_sent',
                'http_referer', 'http_user_agent', 'http_x_forwarded_for']) AS found
    FROM access_lines
), clocked_lines AS (
    SELECT msg_id, log, arrival_ms, found.*,
           CASE WHEN regexp_full_match(found.time_text,
                    '\d\d/[A-Za-z]{3}/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]((0\d|1[0-7])[0-5]\d|1800)')
                THEN epoch_ms(try_strptime(found.time_text[:20], '%d/%b/%Y:%H:%M:%S')) END AS clock_ms
    FROM matched_lines
), lines AS (
    SELECT *, if(remote_addr = '', arrival_ms, clock_ms - 28800000) AS time_local,
           CASE WHEN log IS NULL THEN 'null_line' WHEN remote_addr = '' THEN 'no_match'
                WHEN clock_ms IS NULL THEN 'bad_time' ELSE 'ok' END AS line_outcome
    FROM clocked_lines
), payloads AS (
    SELECT 'events' AS topic, * FROM event_messages UNION ALL SELECT 'logs', * FROM parsed_log_messages
), objects AS (
    SELECT topic, msg_id, payload FROM payloads
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), members AS (
    SELECT topic, msg_id, member.key, member.type, member.value ->> '$' AS text
    FROM objects, json_each(objects.payload) AS member
    QUALIFY row_number() OVER (PARTITION BY topic, msg_id, member.key ORDER BY member.id DESC) = 1
), decoded_payloads AS (
    SELECT payloads.*, objects.msg_id IS NOT NULL AS is_object, fields
    FROM payloads
    LEFT JOIN objects USING (topic, msg_id)
    LEFT JOIN (SELECT topic, msg_id, map(list(key), list(text)) AS fields FROM members GROUP BY ALL)
        USING (topic, msg_id)
), message_events AS (
    SELECT msg_id, shard, epoch_ms(received_at) AS arrival_ms, payload, is_object,
           fields['evt'] AS evt, fields['app'] AS app, fields['uid'] AS uid, fields['ts'] AS ts,
           fields['url'] AS url, fields['action'] AS action,
           CASE WHEN regexp_full_match(ts, '[0-9]{1,13}') THEN ts::BIGINT END AS ms
    FROM decoded_payloads WHERE topic = 'events'
), checked_log_payloads AS (
    SELECT msg_id, fields['time_local'] AS time_text,
           NOT is_object OR (time_text IS NOT NULL AND NOT (
               regexp_full_match(time_text, '-?[0-9]+') AND try_cast(time_text AS BIGINT) IS NOT NULL)) AS malformed,
           if(malformed, NULL, fields) AS kept
    FROM decoded_payloads WHERE topic = 'logs'
), message_logs AS (
    SELECT msg_id, kept['remote_addr'] AS remote_addr, kept['remote_user'] AS remote_user,
           kept['time_local']::BIGINT AS time_local, kept['request'] AS request, kept['status'] AS status,
           kept['body_bytes_sent'] AS body_bytes_sent, kept['http_referer'] AS http_referer,
           kept['http_user_agent'] AS http_user_agent, kept['http_x_forwarded_for'] AS http_x_forwarded_for, malformed
    FROM checked_log_payloads
), request_queries AS (
    -- The query is decoded one character at a time, so that an invalid one can be replaced.
    SELECT request, regexp_extract(request, '\S+ /\S+\?(\S+)', 1) AS query,
           regexp_extract_all(replace(query, '+', ' '),
               '(?i)%[CD].%[89AB].|%E.(%[89AB].){1,2}|%F[0-4](%[89AB].){1,3}|%..|[^%]+') AS characters
    FROM (SELECT request FROM access_records UNION SELECT request FROM lines UNION SELECT request FROM message_logs)
    WHERE NOT contains(regexp_replace(query, '%[0-9A-Fa-f]{2}', '', 'g'), '%')
), request_pieces AS (
    SELECT request, query <> '' AS has_query,
           string_split(coalesce(array_to_string(
               [coalesce(try(url_decode(c)), chr(65533)) FOR c IN characters], ''), ''), '&') AS pieces
    FROM request_queries
), request_parameters AS (
    SELECT request, has_query, split_part(piece, '=', 1) AS param, arg_max(split_part(piece, '=', 2), place) AS value
    FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM request_pieces
          WHERE len([p FOR p IN pieces IF regexp_full_match(p, '=+')]) = 0)
    GROUP BY ALL
), beacons AS (
    -- One row for every different request that isn't rejected.
    SELECT *, if(has_query, params['evt'], '') AS evt, if(has_query, params['app'], '') AS app,
           if(has_query, params['uid'], '') AS uid, if(has_query, params['ts'], '') AS ts,
           if(has_query, params['url'], '') AS url, if(has_query, params['action'], '') AS action,
           CASE WHEN regexp_full_match(ts, '[0-9]{1,13}') THEN ts::BIGINT END AS ms
    FROM (SELECT request, has_query, map(list(param), list(value)) AS params FROM request_parameters GROUP BY ALL)
), line_events AS (
    SELECT * FROM lines JOIN beacons USING (request) WHERE line_outcome IN ('ok', 'no_match')
), records AS (
    SELECT *, split_part(http_x_forwarded_for, ',', 1) AS forwarded,
           nullif(if(coalesce(forwarded, '') IN ('', '-'), remote_addr, forwarded), '') AS client,
           CASE WHEN contains(request, ' ') THEN split_part(request[instr(request, ' ') + 1:], '?', 1) END AS path
    FROM access_records
), timed_records AS (
    SELECT *, epoch_ms(time_local + 28800000)::DATE AS day, time_local // 60000 * 60000 AS minute_ms
    FROM records WHERE time_local >= 0 AND time_local < 10000000000000
), timed_events AS (
    SELECT *, epoch_ms(received_at) AS arrival_ms, try_cast(ts AS BIGINT) AS ms,
           ms // 60000 * 60000 AS minute_ms, try(epoch_ms(ms + 28800000))::DATE AS day
    FROM tracked_events WHERE regexp_full_match(ts, '[0-9]{1,13}')
), visitor_events AS (
    SELECT * FROM timed_events WHERE app <> '' AND uid <> ''
), visits AS (
    -- Page views in each visitor's order, with the move that leaves each.
    SELECT *, coalesce(ms - lag(ms) OVER journey >= 1800000, true) AS is_entry,
           CASE WHEN lead(ms) OVER journey - ms < 1800000 THEN lead(url) OVER journey END AS to_url,
           CASE WHEN lead(ms) OVER journey - ms < 1800000 THEN lead(ms) OVER journey - ms END AS dwell_ms
    FROM (SELECT DISTINCT * FROM visitor_events WHERE evt = 'pv' AND url <> '')
    WINDOW journey AS (PARTITION BY app, uid ORDER BY ms, msg_id)
)
