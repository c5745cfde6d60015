-- Lines per template and hour.
SELECT template_id, date_trunc('hour', event_time) AS hour_start, count(*) AS line_count
FROM matched_records
WHERE template_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
