-- Routes in which a parent keeps its first 99 named keys.
WITH
arrivals AS (
    SELECT *, min(seq) OVER (PARTITION BY log_type, n_tokens, route[1]) AS arrival FROM route_logs
),
first_keys AS (
    SELECT seq, log_type, n_tokens, route,
           CASE WHEN dense_rank() OVER (PARTITION BY log_type, n_tokens, route[1] = '<*>'
                                        ORDER BY arrival) < 100
                THEN route[1] ELSE '<*>' END AS first_key
    FROM arrivals
),
second_arrivals AS (
    SELECT *, min(seq) OVER (PARTITION BY log_type, n_tokens, first_key, route[2]) AS arrival
    FROM first_keys
),
capped AS (
    SELECT *,
           [first_key,
            CASE WHEN dense_rank() OVER (PARTITION BY log_type, n_tokens, first_key, route[2] = '<*>'
                                         ORDER BY arrival) < 100
                 THEN route[2] ELSE '<*>' END][:len(route)] AS keys
    FROM second_arrivals
)
SELECT seq, log_type, n_tokens, keys AS route, keys != capped.route AS overflowed FROM capped
