-- Gateway records per call pattern, with the status cut off.
SELECT CASE WHEN status = '' THEN pattern ELSE left(pattern, -length(' → ' || status)) END AS pattern,
       count(*) AS line_count
FROM label_access_patterns JOIN extract_access_fields USING (seq)
GROUP BY 1
