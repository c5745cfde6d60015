-- Gateway and service records under both naming rules.
SELECT seq, value,
       CASE WHEN contains(log_name, 'envoy_gateway') THEN 'envoy' ELSE 'service' END AS substring_type,
       CASE WHEN ends_with(log_name, 'envoy_gateway') THEN 'envoy'
            WHEN ends_with(log_name, 'service_application') THEN 'service' END AS suffix_type
FROM log_records
WHERE contains(log_name, 'envoy_gateway') OR contains(log_name, 'service_application')
