SELECT record_id,
    CASE
        WHEN invoices.record_id IS NULL THEN 'no_header'
        WHEN invoice_amount IS NULL THEN 'no_amount'
        WHEN sums.record_id IS NULL THEN 'no_lines'
        WHEN invoice_amount <> sums.line_sum THEN 'mismatch'
    END AS issue,
    invoice_amount,
    coalesce(sums.n_lines, 0) AS n_lines,
    coalesce(sums.line_sum, 0) AS line_sum,
    (invoice_amount - coalesce(sums.line_sum, 0))::DECIMAL(28, 2) AS difference
FROM invoices FULL JOIN {{line_sums}} sums USING (record_id)
WHERE issue IS NOT NULL
