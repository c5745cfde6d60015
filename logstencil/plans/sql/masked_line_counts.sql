-- Distinct masked lines.
SELECT log_type, array_to_string(tokens, ' ') AS masked_line,
       count(*) AS line_count, min(seq) AS first_seq
FROM tokenize_logs
GROUP BY ALL
