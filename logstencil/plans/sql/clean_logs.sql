-- Stripped, non-blank messages.
SELECT seq, log_name, message
FROM (SELECT *, regexp_replace(value, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS message
      FROM log_records)
WHERE message != ''
