-- The access table with its records' columns and an error flag.
SELECT *, regexp_matches(status, '^[4-9]') AS is_error
FROM extract_access_fields JOIN timed_records USING (seq)
