-- Each template's three worst-fitting distinct lines.
SELECT template_id,
       CAST(row_number() OVER (PARTITION BY template_id ORDER BY score, seq) AS INT) AS rank,
       seq, score, value
FROM (SELECT * FROM matched_records
      WHERE template_id IS NOT NULL
      QUALIFY seq = min(seq) OVER (PARTITION BY template_id, tokens))
QUALIFY rank <= 3
