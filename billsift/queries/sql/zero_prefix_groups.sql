SELECT party_id,
    ltrim(invoice_id, '0') AS bare_number,
    count(DISTINCT invoice_id) AS n_spellings,
    count(*) AS n_invoices,
    min(record_id) AS first_record_id,
    count(DISTINCT invoice_amount) AS n_amounts,
    coalesce(sum(invoice_amount), 0)::DECIMAL(28, 2) AS total_amount
FROM invoices
WHERE bare_number <> ''
GROUP BY party_id, bare_number
HAVING n_spellings > 1
