-- The share of lines under each run's five most frequent templates.
SELECT run_ts, log_type, count(*) AS num_templates, CAST(sum(line_count) AS BIGINT) AS total_lines,
       CAST(list_sum(max(line_count, 5)) AS BIGINT) AS top_lines,
       100 * top_lines / nullif(total_lines, 0) AS coverage_pct
FROM snapshot_template_runs
GROUP BY run_ts, log_type
