-- The values at the wildcards of exactly matched lines.
SELECT seq, template_id, [pair[1] FOR pair IN list_zip(tokens, pattern) IF pair[2] = '<*>'] AS parameters
FROM matched_records
WHERE score = 1
