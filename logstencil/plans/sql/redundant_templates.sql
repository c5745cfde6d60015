-- Templates that a more general one covers, by comparing all of equal length.
WITH templates AS (
    SELECT log_type, tokens, array_to_string(tokens, ' ') AS template,
           len([token FOR token IN tokens IF token = '<*>']) AS wildcards,
           CAST(sum(line_count) AS BIGINT) AS line_count
    FROM tokenized_exports
    GROUP BY log_type, tokens
)
SELECT narrow.log_type, narrow.template, narrow.line_count, count(*) AS cover_count,
       first(wide.template ORDER BY wide.wildcards, wide.template) AS closest_cover
FROM templates AS narrow
JOIN templates AS wide ON wide.log_type = narrow.log_type AND len(wide.tokens) = len(narrow.tokens)
WHERE wide.template != narrow.template AND wide.wildcards < len(wide.tokens)
  AND list_bool_and([pair[1] IN ('<*>', pair[2]) FOR pair IN list_zip(wide.tokens, narrow.tokens)])
GROUP BY ALL
