SELECT direction,
    upper(currency) AS currency,
    count(*) FILTER (payment_date IS NOT NULL) AS n_paid,
    coalesce(sum(invoice_amount) FILTER (payment_date IS NOT NULL), 0)::DECIMAL(28, 2) AS paid_amount,
    count(*) FILTER (payment_date IS NULL) AS n_open,
    coalesce(sum(invoice_amount) FILTER (payment_date IS NULL), 0)::DECIMAL(28, 2) AS open_amount
FROM invoices
WHERE record_id IN (SELECT record_id_b FROM {{flag_duplicates}})
GROUP BY ALL
