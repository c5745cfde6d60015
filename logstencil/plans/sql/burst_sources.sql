-- The largest contributor to each upward burst.
SELECT template_id, hour_start, line_count, count(*) OVER burst AS source_count,
       env AS top_env, cmdb_id AS top_cmdb_id, lines AS top_lines
FROM template_bursts
JOIN (SELECT template_id, date_trunc('hour', event_time) AS hour_start, env, cmdb_id,
             count(*) AS lines, min(seq) AS first_seq
      FROM matched_records GROUP BY ALL) USING (template_id, hour_start)
WHERE direction = 'up'
WINDOW burst AS (PARTITION BY template_id, hour_start)
QUALIFY row_number() OVER (burst ORDER BY lines DESC, first_seq) = 1
