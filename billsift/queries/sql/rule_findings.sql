SELECT record_id, 'paid_before_billed' AS check_name, 'error' AS severity,
    'payment_date ' || payment_date || ' before invoice_date ' || invoice_date AS detail
FROM invoices WHERE payment_date < invoice_date
UNION ALL
SELECT record_id, 'paid_without_date', 'warning', 'paid without payment_date'
FROM invoices WHERE status = 'paid' AND payment_date IS NULL
UNION ALL
SELECT record_id, 'non_positive_amount', 'warning', 'amount ' || invoice_amount
FROM invoices WHERE invoice_amount <= 0
