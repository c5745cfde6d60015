-- Messages masked with the preset of their type.
SELECT seq, 'envoy' AS log_type, masked FROM mask_envoy
UNION ALL SELECT seq, 'service', masked FROM mask_service
