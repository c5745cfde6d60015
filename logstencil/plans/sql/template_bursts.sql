-- Hours far off the seven before them. Only hours soon after a count can be.
WITH
hours AS (
    SELECT DISTINCT template_id, hour_start + to_hours(step) AS hour_start
    FROM (SELECT *, unnest(range(8)) AS step FROM template_trend)
),
baselines AS (
    SELECT template_id, hour_start, coalesce(line_count, 0) AS lines,
           coalesce(sum(line_count) OVER earlier, 0) AS total,
           7 * coalesce(sum(line_count * line_count) OVER earlier, 0) - total * total AS spread
    FROM hours LEFT JOIN template_trend USING (template_id, hour_start)
    WINDOW earlier AS (PARTITION BY template_id ORDER BY hour_start
                       RANGE BETWEEN INTERVAL 7 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
SELECT template_id, hour_start, lines AS line_count, total / 7 AS baseline_mean,
       sqrt(spread) / 7 AS baseline_stddev,
       CASE WHEN 7 * lines > total THEN 'up' ELSE 'down' END AS direction
FROM baselines
WHERE hour_start >= (SELECT min(hour_start) + INTERVAL 7 HOURS FROM template_trend)
  AND hour_start <= (SELECT max(hour_start) FROM template_trend)
  AND (7 * lines - total) * (7 * lines - total) >= 9 * greatest(spread, 49)
