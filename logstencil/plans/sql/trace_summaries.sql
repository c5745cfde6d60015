-- One row per trace.
SELECT trace_id, count(*) AS call_count, count(DISTINCT nullif(service, '')) AS service_count,
       count(*) FILTER (is_error) AS error_count,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM gateway_calls
WHERE trace_id != ''
GROUP BY trace_id
