-- Requested paths and their endpoints.
SELECT path,
       CASE WHEN len(segments) = 0 THEN cut
            ELSE array_to_string([CASE WHEN regexp_full_match(segment, '[A-Z0-9_-]+') THEN '<*>'
                                       ELSE string_split(segment, '.')[-1] END
                                  FOR segment IN segments], '/') END AS endpoint,
       request_count
FROM (
    SELECT *, split_part(path, '?', 1) AS cut,
           [segment FOR segment IN string_split(cut, '/') IF segment != ''] AS segments
    FROM (SELECT path, count(*) AS request_count FROM extract_access_fields WHERE path != '' GROUP BY path)
)
