-- When each catalog template was seen.
SELECT template_id, known_templates.log_type, count(seq) AS line_count,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT date_trunc('hour', event_time)) AS active_hours
FROM known_templates LEFT JOIN matched_records USING (template_id)
GROUP BY ALL
