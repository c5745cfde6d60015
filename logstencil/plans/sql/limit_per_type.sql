-- The first 500 messages of each log type.
SELECT seq, log_type, value
FROM typed_messages
QUALIFY row_number() OVER (PARTITION BY log_type ORDER BY seq) <= 500
