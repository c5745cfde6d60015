-- Messages per file, per type and overall.
SELECT 'file' AS level, log_type, source_file, count(*) AS record_count FROM typed_messages GROUP BY ALL
UNION ALL SELECT 'type', log_type, NULL, count(*) FROM typed_messages GROUP BY log_type
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM typed_messages
