-- Calls per instance and target.
SELECT env, cmdb_id, target, count(*) AS call_count, count(*) FILTER (is_error) AS error_count
FROM (SELECT *, CASE WHEN is_tcp THEN tcp_target ELSE service END AS target FROM gateway_calls)
WHERE target != ''
GROUP BY ALL
