SELECT shard, hour_start, lines, lags[(lines + 1) // 2] AS median_lag_ms, lags[(lines * 99 + 99) // 100] AS p99_lag_ms,
       lags[lines] AS max_lag_ms
FROM (
    SELECT shard, date_trunc('hour', epoch_ms(arrival_ms + 28800000)) AS hour_start, count(*) AS lines,
           list_sort(list(arrival_ms - epoch_ms(strptime(time_text, '%d/%b/%Y:%H:%M:%S %z')))) AS lags
    FROM lines JOIN access_lines USING (msg_id) WHERE line_outcome = 'ok' GROUP BY ALL
)
