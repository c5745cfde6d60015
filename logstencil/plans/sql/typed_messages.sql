-- Records that have a value and a log type by suffix, with their event time.
SELECT *,
       CASE WHEN ends_with(log_name, 'envoy_gateway') THEN 'envoy' ELSE 'service' END AS log_type
FROM timed_records
WHERE value IS NOT NULL
  AND (ends_with(log_name, 'envoy_gateway') OR ends_with(log_name, 'service_application'))
