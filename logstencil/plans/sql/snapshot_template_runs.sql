-- Lines per run, type and text.
SELECT log_type, run_ts, template, CAST(sum(line_count) AS BIGINT) AS line_count
FROM shard_templates
GROUP BY ALL
