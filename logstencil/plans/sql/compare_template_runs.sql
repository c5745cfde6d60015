-- Each run's templates against those of the run before.
WITH
runs AS (
    SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS earlier_run
    FROM (SELECT DISTINCT run_ts FROM shard_templates)
    QUALIFY earlier_run IS NOT NULL
),
later AS (SELECT * FROM snapshot_template_runs SEMI JOIN runs USING (run_ts)),
earlier AS (
    SELECT runs.run_ts, log_type, template, line_count
    FROM snapshot_template_runs AS totals JOIN runs ON totals.run_ts = earlier_run
)
SELECT run_ts, log_type, template, coalesce(later.line_count, 0) AS line_count,
       coalesce(earlier.line_count, 0) AS previous_count,
       CASE WHEN earlier.line_count IS NULL THEN 'new' WHEN later.line_count IS NULL THEN 'gone'
            ELSE 'kept' END AS change
FROM later FULL JOIN earlier USING (run_ts, log_type, template)
