-- Every line's route, peeled off one key at a time.
WITH RECURSIVE steps AS (
    SELECT seq, log_type, n_tokens, tokens, CAST([] AS VARCHAR[]) AS route FROM tokenize_logs
    UNION ALL
    SELECT seq, log_type, n_tokens,
           CASE WHEN shaky_first AND NOT shaky_last THEN tokens[:-2] ELSE tokens[2:] END,
           list_append(route, CASE WHEN shaky_first AND shaky_last THEN '<*>'
                                   WHEN shaky_first THEN tokens[-1] ELSE tokens[1] END)
    FROM (
        SELECT *,
               regexp_matches(tokens[1] || tokens[-1], '\p{Nd}') AS by_digits,
               CASE WHEN by_digits THEN regexp_matches(tokens[1], '\p{Nd}')
                    ELSE regexp_matches(tokens[1], '[^\pL\pN_]') END AS shaky_first,
               CASE WHEN by_digits THEN regexp_matches(tokens[-1], '\p{Nd}')
                    ELSE regexp_matches(tokens[-1], '[^\pL\pN_]') END AS shaky_last
        FROM steps
        WHERE len(route) < least(2, n_tokens)
    )
)
SELECT seq, log_type, n_tokens, route FROM steps WHERE len(route) = least(2, n_tokens)
