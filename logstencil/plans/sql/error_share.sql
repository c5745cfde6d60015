-- Failed HTTP requests per deployment.
SELECT env, count(*) FILTER (status != '') AS http_lines, count(*) FILTER (is_error) AS error_lines,
       error_lines / nullif(http_lines, 0) AS error_share
FROM gateway_calls
GROUP BY env
