WITH flagged AS {{flag_duplicates}},
queue AS {{queue}},
truth AS {{true_pairs}},
tricks AS {{recall_by_trick}},
counts AS (
    SELECT (SELECT count(*) FROM invoices) AS n_invoices,
        (SELECT count(*) FROM queue) AS n_queued,
        (SELECT count(*) FROM truth) AS n_true,
        (SELECT count(*) FROM truth JOIN {{exact_match_pairs}} USING (record_id_a, record_id_b)) AS n_exact,
        (SELECT count(*) FROM truth JOIN flagged USING (record_id_a, record_id_b)) AS n_fuzzy,
        (SELECT count(*) FROM flagged) AS n_flagged
)
SELECT section, item, value::DOUBLE AS value, NULL::VARCHAR AS note
FROM counts, LATERAL (
    VALUES
        ('summary', 'total_invoices', n_invoices),
        ('summary', 'needs_review', n_queued),
        ('summary', 'clean', n_invoices - n_queued),
        ('summary', 'clean_percent', coalesce(100 * (n_invoices - n_queued) / nullif(n_invoices, 0), 0)),
        ('headline', 'true_pairs', n_true),
        ('headline', 'exact_caught', n_exact),
        ('headline', 'fuzzy_caught', n_fuzzy),
        ('headline', 'fuzzy_flagged', n_flagged),
        ('headline', 'exact_recall', coalesce(n_exact / nullif(n_true, 0), 0)),
        ('headline', 'fuzzy_recall', coalesce(n_fuzzy / nullif(n_true, 0), 0)),
        ('headline', 'gain', n_fuzzy - n_exact)
) figures(section, item, value)
UNION ALL SELECT 'planted', trick, planted, NULL FROM tricks
UNION ALL SELECT 'caught', trick, caught, NULL FROM tricks
UNION ALL SELECT 'findings', check_name, count(*), severity FROM {{job_validate}} GROUP BY check_name, severity
UNION ALL SELECT 'top_cases', record_id::VARCHAR, priority, reasons
FROM (SELECT * FROM queue ORDER BY priority DESC, record_id LIMIT 10)
