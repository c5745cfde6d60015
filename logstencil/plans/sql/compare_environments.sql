-- Lines per template in each deployment.
SELECT template_id, log_type, template, count(*) FILTER (env = 'site1') AS site1_lines,
       count(*) FILTER (env = 'site2') AS site2_lines, count(*) FILTER (env = 'site3') AS site3_lines,
       CAST(count(DISTINCT env) AS INT) AS env_count
FROM matched_records JOIN known_templates USING (template_id, log_type)
WHERE env IN ('site1', 'site2', 'site3')
GROUP BY ALL
