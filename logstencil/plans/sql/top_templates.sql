-- The twenty most frequent templates of each type.
SELECT log_type,
       CAST(row_number() OVER (PARTITION BY log_type ORDER BY line_count DESC, template) AS INT) AS rank,
       template, line_count
FROM write_count_tsv
QUALIFY rank <= 20
