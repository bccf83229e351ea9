-- Each row of `invoices` once for every check that it fails.
WITH summed AS {{summed_invoices}}
SELECT *, 'line_item_sum' AS check_name, 'error' AS severity,
    'header ' || invoice_amount || ' != sum of lines ' || line_sum AS detail
FROM summed WHERE invoice_amount <> line_sum
UNION ALL
SELECT *, 'required_fields', 'error', 'missing required: ' || concat_ws(
    ' ',
    CASE WHEN invoice_id IS NULL THEN 'invoice_id' END,
    CASE WHEN party_id IS NULL THEN 'party_id' END,
    CASE WHEN invoice_date IS NULL THEN 'invoice_date' END,
    CASE WHEN invoice_amount IS NULL THEN 'invoice_amount' END
)
FROM summed WHERE invoice_id IS NULL OR party_id IS NULL OR invoice_date IS NULL OR invoice_amount IS NULL
UNION ALL
SELECT *, 'date_sanity', 'error', 'due_date ' || due_date || ' before invoice_date ' || invoice_date
FROM summed WHERE due_date < invoice_date
UNION ALL
SELECT *, 'missing_po', 'warning', 'no PO number; cannot three-way match'
FROM summed WHERE po_number IS NULL
