-- Exported templates with their tokens.
SELECT *, regexp_extract_all(template, '[^\t-\r\x1c-\x1f\x85\pZ]+') AS tokens FROM shard_templates
