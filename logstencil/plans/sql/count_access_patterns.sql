-- Gateway records per call pattern.
SELECT pattern, count(*) AS line_count FROM label_access_patterns GROUP BY pattern
