-- The review queue that the validation findings and the pairs in `flagged` give.
SELECT record_id, max(priority) AS priority, count(*) AS n_problems, invoice_id, party_name, invoice_amount,
    string_agg(reason, ' | ' ORDER BY reason_no) AS reasons, 'needs_review' AS verdict
FROM {{reasons}} JOIN invoices USING (record_id)
GROUP BY record_id, invoice_id, party_name, invoice_amount
