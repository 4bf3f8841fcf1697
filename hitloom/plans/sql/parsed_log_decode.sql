SELECT * FROM message_logs
