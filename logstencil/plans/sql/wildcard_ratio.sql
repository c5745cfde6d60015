-- The line-weighted share of wildcards per run and type.
SELECT run_ts, log_type, CAST(sum(line_count * len(tokens)) AS BIGINT) AS total_tokens,
       CAST(sum(line_count * len([token FOR token IN tokens IF token = '<*>'])) AS BIGINT)
           AS wildcard_tokens,
       coalesce(wildcard_tokens / nullif(total_tokens, 0), 0) AS wildcard_ratio
FROM tokenized_exports
GROUP BY run_ts, log_type
