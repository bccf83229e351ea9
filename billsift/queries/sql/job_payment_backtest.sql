WITH changes AS (
    SELECT * EXCLUDE (changed_at, received_at), row_number() OVER (ORDER BY changed_at, change_id) AS since
    FROM (SELECT DISTINCT * FROM invoice_updates WHERE op IN ('upsert', 'delete'))
),
named AS (
    SELECT *, lead(since) OVER own AS until, lag(op = 'upsert' AND payment_date IS NOT NULL) OVER own AS was_paid
    FROM (FROM changes UNION ALL BY NAME SELECT *, 'upsert' AS op, 0 AS since FROM invoices)
    WINDOW own AS (PARTITION BY record_id ORDER BY since)
    QUALIFY op = 'upsert'
),
versions AS {{name_keys}},
payments AS (FROM versions WHERE since > 0 AND payment_date IS NOT NULL AND was_paid IS NOT TRUE),
-- A pair with different amounts scores 0.75 at most.
compared AS (
    SELECT a.change_id, b.payment_date, a, b
    FROM payments a JOIN versions b
        ON a.party_id IS NOT DISTINCT FROM b.party_id AND a.invoice_amount IS NOT DISTINCT FROM b.invoice_amount
    WHERE a.record_id <> b.record_id AND b.since <= a.since AND coalesce(a.since < b.until, true)
),
partners AS (
    SELECT change_id, count(*) AS n, count(payment_date) AS n_paid, max(confidence) AS confidence,
        first(record_id_b ORDER BY confidence DESC, record_id_b) AS best_match_id
    FROM {{scores}}
    WHERE confidence >= 0.90
    GROUP BY change_id
),
findings AS (
    WITH invoices AS (SELECT * FROM payments)
    SELECT change_id, count(*) AS n, max(CASE severity WHEN 'error' THEN 0.8 ELSE 0.3 END::DOUBLE) AS priority
    FROM {{failed_checks}}
    GROUP BY change_id
)
SELECT change_id, record_id, invoice_amount, coalesce(findings.n, 0) AS n_findings,
    coalesce(partners.n, 0) AS n_duplicates, coalesce(n_paid, 0) AS n_already_paid, best_match_id,
    greatest(confidence, priority, 0) AS priority
FROM payments LEFT JOIN partners USING (change_id) LEFT JOIN findings USING (change_id)
