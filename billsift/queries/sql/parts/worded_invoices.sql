WITH named AS (SELECT * FROM invoices)
SELECT * FROM {{name_keys}}
