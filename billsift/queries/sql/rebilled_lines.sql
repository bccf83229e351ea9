WITH holdings AS (
    SELECT record_id, invoice_date, (description, qty, unit_price, line_total) AS line, count(*) AS copies,
        sum(count(*)) OVER (PARTITION BY record_id) AS n_lines
    FROM line_items JOIN invoices USING (record_id)
    GROUP BY record_id, invoice_date, line
),
shared AS (
    SELECT a.record_id AS record_id_a, b.record_id AS record_id_b, a.n_lines AS lines_a, b.n_lines AS lines_b,
        sum(least(a.copies, b.copies)) AS shared_lines
    FROM holdings a JOIN holdings b ON a.line IS NOT DISTINCT FROM b.line AND a.record_id < b.record_id
    WHERE coalesce(abs(a.invoice_date - b.invoice_date) < 30, true)
    GROUP BY ALL
)
SELECT *, shared_lines / (lines_a + lines_b - shared_lines) AS overlap
FROM shared ANTI JOIN {{flag_duplicates}} USING (record_id_a, record_id_b)
WHERE overlap >= 0.5
