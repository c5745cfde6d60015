-- Service messages under the terminal masks.
-- DuckDB's word boundaries are ASCII only, so words are fenced with U+FFFF instead.
SELECT seq,
       value.regexp_replace('\x1b\[[\p{Nd};]*[a-zA-Z]', '', 'g')
            .regexp_replace('\[\p{Nd}{2,3}m', '[<TIME>m', 'g')
            .regexp_replace('[\pL\pN_]+', chr(65535) || '\0' || chr(65535), 'g')
            .regexp_replace('\x{FFFF}[0-9a-f]{8}\x{FFFF}(-\x{FFFF}[0-9a-f]{4}\x{FFFF}){3}'
                            || '-\x{FFFF}[0-9a-f]{12}\x{FFFF}', '<UUID>', 'g')
            .regexp_replace('(\x{FFFF}\p{Nd}{1,3}\x{FFFF}\.){3}\x{FFFF}\p{Nd}{1,3}\x{FFFF}', '<IP>', 'g')
            .regexp_replace('\x{FFFF}\p{Nd}+\x{FFFF}', '<NUM>', 'g')
            .replace(chr(65535), '') AS masked
FROM log_records
WHERE value IS NOT NULL
  AND contains(log_name, 'service_application') AND NOT contains(log_name, 'envoy_gateway')
