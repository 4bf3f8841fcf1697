SELECT msg_id, remote_addr, remote_user, time_local, request, status, body_bytes_sent,
       http_referer, http_user_agent, http_x_forwarded_for
FROM lines WHERE line_outcome IN ('ok', 'no_match')
