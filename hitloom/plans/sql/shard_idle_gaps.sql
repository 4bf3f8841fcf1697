SELECT shard, epoch_ms(ms + 28800000)::DATE AS day, count(*) AS messages, count(*) FILTER (gap > 10000) AS idle_gaps,
       sum(if(gap > 10000, gap, 0))::BIGINT AS idle_ms, max(gap) AS longest_gap_ms
FROM (SELECT shard, epoch_ms(received_at) AS ms,
             ms - lag(ms) OVER (PARTITION BY shard ORDER BY received_at, msg_id) AS gap
      FROM event_messages)
GROUP BY ALL
