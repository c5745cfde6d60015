-- Every line with its record's columns and its best template, if any.
SELECT timed_records.*, log_type, tokens, template_id, score, pattern
FROM tokenize_logs
JOIN timed_records USING (seq)
LEFT JOIN (
    SELECT * FROM template_scores
    WHERE score >= st
    QUALIFY row_number() OVER (PARTITION BY first_seq ORDER BY score DESC, wildcards DESC, template_id) = 1
) USING (log_type, tokens)
