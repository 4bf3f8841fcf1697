SELECT msg_id, found.remote_addr, found.remote_user,
       epoch_ms(try_strptime(found.clock, '%d/%b/%Y:%H:%M:%S')) - 28800000 AS time_local,
       found.* EXCLUDE (remote_addr, remote_user, clock)
FROM (
    SELECT msg_id, regexp_extract(
        log,
        '(\S+) - (\S+) \[(\S{20}) [+-]\d{4}\] "(\S+\s\S+)\s\S+" (\d+) (\d+|-) "([^"]*)" "([^"]*)"(?: "([^"]*)")?',
        ['remote_addr', 'remote_user', 'clock', 'request', 'status', 'body_bytes_sent',
         'http_referer', 'http_user_agent', 'http_x_forwarded_for']) AS found
    FROM lines WHERE line_outcome = 'no_match'
)
WHERE time_local IS NOT NULL
