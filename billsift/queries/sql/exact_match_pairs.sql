SELECT a.record_id AS record_id_a, b.record_id AS record_id_b, a.party_id, a.invoice_id, a.invoice_amount
FROM invoices a JOIN invoices b
    ON a.party_id IS NOT DISTINCT FROM b.party_id
    AND a.invoice_id IS NOT DISTINCT FROM b.invoice_id
    AND a.invoice_amount IS NOT DISTINCT FROM b.invoice_amount
WHERE a.record_id < b.record_id
