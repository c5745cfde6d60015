-- Masked gateway messages.
-- DuckDB's word boundaries are ASCII only, so words are fenced with U+FFFF instead.
SELECT seq,
       value.regexp_replace('[\pL\pN_]+', chr(65535) || '\0' || chr(65535), 'g')
            .regexp_replace('\x{FFFF}[0-9a-fA-F]{8}\x{FFFF}(-\x{FFFF}[0-9a-fA-F]{4}\x{FFFF}){3}'
                            || '-\x{FFFF}[0-9a-fA-F]{12}\x{FFFF}', '<TID>', 'g')
            .regexp_replace('(\x{FFFF}\p{Nd}{1,3}\x{FFFF}\.){3}\x{FFFF}\p{Nd}{1,3}\x{FFFF}'
                            || ':\x{FFFF}\p{Nd}+\x{FFFF}', '<ADDR>', 'g')
            .regexp_replace('(\x{FFFF}\p{Nd}{1,3}\x{FFFF}\.){3}\x{FFFF}\p{Nd}{1,3}\x{FFFF}', '<IP>', 'g')
            .regexp_replace('\x{FFFF}\p{Nd}+\x{FFFF}', '<NUM>', 'g')
            .replace(chr(65535), '') AS masked
FROM typed_messages
WHERE log_type = 'envoy'
