-- The call pattern of every gateway record.
SELECT seq,
       CASE WHEN is_tcp AND tcp_target = '' THEN 'TCP'
            WHEN is_tcp THEN 'TCP → port:' || split_part(tcp_target, ':', 2)
            WHEN is_internal THEN 'envoy internal'
            ELSE concat(coalesce(nullif(method, ''), '?'), ' ', endpoint, ' → ' || nullif(status, ''))
       END AS pattern
FROM extract_access_fields LEFT JOIN normalize_paths USING (path)
