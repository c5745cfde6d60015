-- Every line's best template.
SELECT seq, log_type, template_id, score FROM matched_records
