SELECT msg_id, remote_addr, remote_user, wall_clock AS time_local,
       request, status, body_bytes_sent, http_referer, http_user_agent, http_x_forwarded_for,
       record.time_local AS ts, 'access-log-' || coalesce(wall_clock::DATE::VARCHAR, 'undated') AS index_name
FROM (SELECT *, CASE WHEN time_local >= 0 AND time_local < 10000000000000
                     THEN epoch_ms(time_local // 1000 * 1000 + 28800000) END AS wall_clock
      FROM access_records) record
