WITH candidates AS (
    SELECT (truth.record_id_a IS NOT NULL)::BIGINT AS label
    FROM invoices a JOIN invoices b ON a.party_id IS NOT DISTINCT FROM b.party_id AND a.record_id < b.record_id
        LEFT JOIN {{true_pairs}} truth ON a.record_id = record_id_a AND b.record_id = record_id_b
),
sizes AS (
    SELECT label, count(candidates.label) AS n_pairs, (3 * n_pairs + 5) // 10 AS n_test, n_pairs - n_test AS n_train
    FROM range(2) labels(label) LEFT JOIN candidates USING (label)
    GROUP BY label
)
SELECT *, sum(n_train) OVER () / nullif(2 * n_train, 0) AS class_weight FROM sizes
