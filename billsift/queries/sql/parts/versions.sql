WITH named AS (SELECT DISTINCT * FROM invoice_updates WHERE op = 'upsert')
SELECT * FROM {{name_keys}}
