-- Almaty went from UTC+6 to UTC+5 at 2024-02-29 18:00 UTC.
SELECT msg_id, remote_addr, remote_user, wall_clock AS time_local, request, status, body_bytes_sent, http_referer,
       http_user_agent, http_x_forwarded_for, line.time_local AS ts, 'access-log-' || wall_clock::DATE AS index_name
FROM (SELECT *, date_trunc('second', epoch_ms(time_local + if(time_local < 1709229600000, 6, 5) * 3600000)) AS wall_clock
      FROM lines WHERE line_outcome IN ('ok', 'no_match')) line
