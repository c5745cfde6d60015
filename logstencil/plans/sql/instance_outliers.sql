-- Each instance's distance from its peers, over all templates of its log name.
WITH
own AS (
    SELECT log_name, env, cmdb_id, coalesce(CAST(template_id AS VARCHAR), '') AS kind, count(*) AS lines
    FROM matched_records
    WHERE cmdb_id IS NOT NULL
    GROUP BY ALL
),
pooled AS (SELECT log_name, kind, sum(lines) AS pooled_lines FROM own GROUP BY ALL),
instances AS (
    SELECT *, CAST(sum(line_count) OVER (PARTITION BY log_name) - line_count AS BIGINT) AS peer_lines
    FROM (SELECT log_name, env, cmdb_id, CAST(sum(lines) AS BIGINT) AS line_count FROM own GROUP BY ALL)
),
distances AS (
    SELECT log_name, env, cmdb_id, line_count, peer_lines,
           sum(abs(coalesce(lines, 0) / line_count
                   - (pooled_lines - coalesce(lines, 0)) / nullif(peer_lines, 0))) / 2 AS distance
    FROM instances JOIN pooled USING (log_name) LEFT JOIN own USING (log_name, env, cmdb_id, kind)
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN distance < 1e-9 THEN 0 ELSE distance END AS distance) FROM distances
