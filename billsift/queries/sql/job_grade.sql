WITH truth AS {{true_pairs}},
exact AS {{exact_match_pairs}},
counts AS (
    SELECT (SELECT count(*) FROM invoices) AS n_invoices,
        (
            SELECT count(*)
            FROM invoices a JOIN invoices b ON a.party_id IS NOT DISTINCT FROM b.party_id AND a.record_id < b.record_id
        ) AS candidate_pairs,
        (SELECT count(*) FROM truth) AS n_true_pairs,
        *,
        (SELECT count(*) FROM exact) AS exact_flagged,
        (SELECT count(*) FROM exact JOIN truth USING (record_id_a, record_id_b)) AS exact_true_positives
    FROM (SELECT * FROM {{threshold_sweep}} ORDER BY f1 DESC, threshold DESC LIMIT 1)
)
SELECT *,
    printf('%.4f', coalesce(exact_true_positives / nullif(exact_flagged, 0), 0))::DOUBLE AS exact_precision,
    printf('%.4f', coalesce(exact_true_positives / nullif(n_true_pairs, 0), 0))::DOUBLE AS exact_recall,
    true_positives - exact_true_positives AS gain
FROM counts
