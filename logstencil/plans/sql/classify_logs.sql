-- A log type for every record.
SELECT seq, log_name,
       CASE WHEN ends_with(log_name, 'envoy_gateway') THEN 'envoy' ELSE 'service' END AS log_type
FROM log_records
