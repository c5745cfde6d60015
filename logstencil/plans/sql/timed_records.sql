-- Records with their event time, if their timestamp is ten digits of epoch seconds.
SELECT *,
       CASE WHEN regexp_full_match("timestamp", '[0-9]{10}')
            THEN make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) END AS event_time
FROM log_records
