SELECT msg_id, remote_addr, remote_user, date_trunc('second', epoch_ms(lines.time_local + 28800000)) AS time_local,
       request, status, body_bytes_sent, http_referer, http_user_agent, http_x_forwarded_for, lines.time_local AS ts,
       'access-log-' || epoch_ms(lines.time_local + 28800000)::DATE AS index_name
FROM lines WHERE line_outcome IN ('ok', 'no_match')
