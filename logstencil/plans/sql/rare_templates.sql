-- Templates with at most half a percent of their type's lines.
SELECT template_id, log_type, template, lines AS line_count, lines / total AS share
FROM (SELECT template_id, count(*) AS lines FROM matched_records GROUP BY template_id)
JOIN known_templates USING (template_id)
JOIN (SELECT log_type, count(*) AS total FROM matched_records GROUP BY log_type) USING (log_type)
WHERE 200 * lines <= total
