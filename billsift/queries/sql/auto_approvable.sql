SELECT record_id, invoice_id, party_id, due_date, invoice_amount, upper(currency) AS currency
FROM invoices ANTI JOIN {{job_review}} USING (record_id)
