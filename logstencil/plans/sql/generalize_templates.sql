-- What all lines of a log name, length and route share.
WITH
cells AS (
    SELECT log_name, n_tokens, array_to_string(route, ' ') AS route_text,
           unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM tokenize_logs JOIN route_logs USING (seq, n_tokens) JOIN log_records USING (seq)
),
places AS (
    SELECT log_name, n_tokens, route_text, place, count(*) AS line_count,
           CASE WHEN min(token) = max(token) THEN min(token) ELSE '<*>' END AS shared
    FROM cells
    GROUP BY ALL
)
SELECT log_name, n_tokens, route_text, string_agg(shared, ' ' ORDER BY place) AS template, line_count
FROM places
GROUP BY ALL
