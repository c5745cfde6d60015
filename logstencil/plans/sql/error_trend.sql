-- Failed HTTP requests per deployment, service and hour.
SELECT env, service, date_trunc('hour', event_time) AS hour_start, count(*) AS http_lines,
       count(*) FILTER (is_error) AS error_lines, error_lines / http_lines AS error_share
FROM gateway_calls
WHERE status != '' AND event_time IS NOT NULL
GROUP BY env, service, hour_start
