-- Gateway lines per template and status other than 200.
SELECT template_id, status, template, count(*) AS line_count
FROM matched_records
JOIN extract_access_fields USING (seq)
LEFT JOIN known_templates USING (template_id)
WHERE matched_records.log_type = 'envoy' AND status NOT IN ('', '200')
GROUP BY ALL
