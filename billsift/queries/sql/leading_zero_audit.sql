SELECT record_id, invoice_id, invoice_amount FROM invoices WHERE invoice_id LIKE '0%'
