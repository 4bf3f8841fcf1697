SELECT msg_id, time_text[-5:] AS utc_offset, epoch_ms(strptime(time_text, '%d/%b/%Y:%H:%M:%S %z')) AS ts,
       time_local AS assumed_ts, epoch_ms(ts + 28800000)::DATE <> epoch_ms(clock_ms)::DATE AS wrong_day
FROM lines WHERE line_outcome = 'ok'
