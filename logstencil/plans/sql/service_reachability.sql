-- Shortest call chains. None is longer than the number of callers.
WITH RECURSIVE
calls AS (
    SELECT DISTINCT env, regexp_replace(cmdb_id, '-[0-9]+$', '') AS caller, service AS callee
    FROM gateway_calls
    WHERE service != '' AND cmdb_id IS NOT NULL
),
chains AS (
    SELECT *, 1 AS hops FROM calls
    UNION
    SELECT chains.env, chains.caller, calls.callee, hops + 1
    FROM chains JOIN calls ON calls.env = chains.env AND calls.caller = chains.callee
    WHERE hops < (SELECT count(DISTINCT caller) FROM calls)
)
SELECT env, caller, callee, min(hops) AS hops FROM chains WHERE caller != callee GROUP BY ALL
