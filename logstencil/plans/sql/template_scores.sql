-- Every distinct line scored against every catalog template of its type and length.
SELECT log_type, tokens, first_seq, template_id, st, pattern,
       CAST(len([token FOR token IN pattern IF token = '<*>']) AS INT) AS wildcards,
       CASE WHEN wildcards = n_tokens THEN CAST(tokens = pattern AS DOUBLE)
            ELSE len([pair FOR pair IN list_zip(tokens, pattern)
                      IF pair[1] = pair[2] AND pair[2] != '<*>']) / (n_tokens - wildcards) END AS score
FROM (SELECT log_type, tokens, n_tokens, min(seq) AS first_seq FROM tokenize_logs GROUP BY ALL)
JOIN (SELECT *, regexp_extract_all(template, '[^\t-\r\x1c-\x1f\x85\pZ]+') AS pattern,
             len(pattern) AS n_tokens
      FROM known_templates) USING (log_type, n_tokens)
