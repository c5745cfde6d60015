-- Pairs of a distinct line and a template that score at least a half.
SELECT first_seq, template_id, score, wildcards FROM template_scores WHERE score >= 0.5
