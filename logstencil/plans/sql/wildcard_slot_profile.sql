-- The values behind each wildcard.
SELECT template_id, CAST(place AS INT) AS token_position, CAST(sum(lines) AS BIGINT) AS line_count,
       count(*) AS distinct_values, first(token ORDER BY lines DESC, token) AS top_value,
       max(lines) AS top_count
FROM (
    SELECT template_id, place, token, count(*) AS lines
    FROM (SELECT template_id, unnest(tokens) AS token, unnest(pattern) AS expected,
                 generate_subscripts(tokens, 1) AS place
          FROM matched_records)
    WHERE expected = '<*>'
    GROUP BY ALL
)
GROUP BY template_id, place
