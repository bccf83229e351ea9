SELECT record_id_a, record_id_b,
    CASE
        WHEN truth.record_id_a IS NULL THEN 'false_alarm'
        WHEN confidence >= 0.90 THEN 'caught'
        WHEN confidence < 0.90 THEN 'below_threshold'
        WHEN a.record_id <> b.record_id THEN 'lost_by_blocking'
        ELSE 'bad_label'
    END AS outcome,
    confidence
FROM {{job_detect}} scored FULL JOIN {{true_pairs}} truth USING (record_id_a, record_id_b)
    LEFT JOIN invoices a ON a.record_id = record_id_a
    LEFT JOIN invoices b ON b.record_id = record_id_b
WHERE confidence >= 0.90 OR truth.record_id_a IS NOT NULL
