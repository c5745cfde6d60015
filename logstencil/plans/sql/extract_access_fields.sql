-- The access table.
SELECT seq, is_tcp, is_internal, request.method, request.path, request.protocol,
       regexp_extract(http, 'HTTP/\p{Nd}(?:\.\p{Nd})?"[\t-\r\x1c-\x1f\x85\pZ]+(\p{Nd}{3})', 1) AS status,
       regexp_extract(http, '"([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"', 1) AS trace_id,
       regexp_extract(http, '"([\pL\pN_][\pL\pN_.-]*):\p{Nd}{2,5}"', 1) AS service,
       CASE WHEN is_tcp AND peer.port != '' THEN peer.host || ':' || peer.port ELSE '' END AS tcp_target
FROM (
    SELECT seq,
           regexp_matches(value, '^"-[\t-\r\x1c-\x1f\x85\pZ]+-[\t-\r\x1c-\x1f\x85\pZ]+-"') AS is_tcp,
           regexp_matches(value, '(?i)^(warning|error|info|debug|trace)[\t-\r\x1c-\x1f\x85\pZ]')
               AS is_internal,
           CASE WHEN is_tcp OR is_internal THEN '' ELSE value END AS http,
           regexp_extract(http, '"([A-Z]+)[\t-\r\x1c-\x1f\x85\pZ]+(/[^\t-\r\x1c-\x1f\x85\pZ]*?)'
                                || '[\t-\r\x1c-\x1f\x85\pZ]+(HTTP/\p{Nd}(?:\.\p{Nd})?)"',
                          ['method', 'path', 'protocol']) AS request,
           regexp_extract(value, '"(\p{Nd}{1,3}(?:\.\p{Nd}{1,3}){3}):\p{Nd}{2,5}"'
                                 || '[\t-\r\x1c-\x1f\x85\pZ]+outbound\|(\p{Nd}+)',
                          ['host', 'port']) AS peer
    FROM log_records
    WHERE value IS NOT NULL AND contains(log_name, 'envoy_gateway')
)
