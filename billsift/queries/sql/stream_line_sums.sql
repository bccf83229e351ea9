SELECT record_id, n_lines, line_sum,
    CASE
        WHEN invoices.record_id IS NULL THEN 'no_header'
        WHEN invoice_amount IS NULL THEN 'no_amount'
        WHEN line_sum = invoice_amount THEN 'balanced'
        WHEN line_sum < invoice_amount THEN 'short'
        ELSE 'over'
    END AS balance
FROM {{line_sums}} LEFT JOIN invoices USING (record_id)
