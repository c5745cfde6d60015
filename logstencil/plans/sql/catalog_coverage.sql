-- Exact, loose and unmatched lines per source.
SELECT env, log_name, count(*) AS line_count, count(*) FILTER (score = 1) AS exact_lines,
       count(*) FILTER (score < 1) AS loose_lines, count(*) FILTER (score IS NULL) AS unmatched_lines,
       count(template_id) / count(*) AS coverage
FROM matched_records
GROUP BY env, log_name
