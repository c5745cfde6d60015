"""Reference DuckDB SQL for corpus queries, written for clarity rather than performance."""

DECONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
item_windows AS (
    SELECT item_id, least(len(words), 13) AS width, unnest(list_transform(
        range(len(words) - width + 1), lambda at_word: words[at_word + 1 : at_word + width])) AS run
    FROM worded WHERE doc_id IS NULL AND len(words) > 0
),
document_windows AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start, unnest(list_transform(
        range(len(words) - width + 1), lambda at_word: words[at_word + 1 : at_word + width])) AS run
    FROM worded JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
    WHERE doc_id IS NOT NULL
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM document_windows JOIN item_windows USING (width, run)
),
sizes AS (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM sizes LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words
"""
