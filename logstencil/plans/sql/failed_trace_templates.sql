-- Service templates by the outcome of their lines' traces.
SELECT template_id, count(*) AS traced_lines, count(*) FILTER (failed) AS failed_lines,
       count(DISTINCT trace_id) FILTER (failed) AS failed_traces,
       failed_lines / traced_lines AS failed_share
FROM matched_records
JOIN (SELECT trace_id, bool_or(is_error) AS failed FROM gateway_calls WHERE trace_id != '' GROUP BY ALL)
  ON trace_id = regexp_extract(value, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
WHERE log_type = 'service'
GROUP BY template_id
