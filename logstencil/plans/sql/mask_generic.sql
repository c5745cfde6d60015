-- Masked plain-text lines.
-- DuckDB's word boundaries are ASCII only, so words are fenced with U+FFFF instead.
SELECT seq, file_path,
       line_text.regexp_replace('^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
            .regexp_replace('[\pL\pN_]+', chr(65535) || '\0' || chr(65535), 'g')
            .regexp_replace('(\x{FFFF}\p{Nd}{1,3}\x{FFFF}\.){3}\x{FFFF}\p{Nd}{1,3}\x{FFFF}', '<IP>', 'g')
            .regexp_replace('\p{Nd}+', '<NUM>', 'g')
            .replace(chr(65535), '') AS masked
FROM plain_lines
WHERE regexp_matches(line_text, '[^\t-\r\x1c-\x1f\x85\pZ]')
