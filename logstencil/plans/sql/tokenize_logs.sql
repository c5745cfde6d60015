-- The tokens of every message that has any.
SELECT seq, log_type, tokens, CAST(len(tokens) AS INT) AS n_tokens
FROM (SELECT *, regexp_extract_all(masked, '[^\t-\r\x1c-\x1f\x85\pZ]+') AS tokens FROM mask_by_type)
WHERE len(tokens) > 0
