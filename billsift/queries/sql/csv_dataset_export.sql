SELECT nullif(COLUMNS('(.*)')::VARCHAR, '') AS "\1" FROM invoices
