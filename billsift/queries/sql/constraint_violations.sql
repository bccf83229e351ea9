SELECT 'parties' AS table_name, 'party_id' AS column_name, 'not_null' AS rule, count(*) - count(party_id) AS violations
FROM parties
UNION ALL SELECT 'parties', 'party_name', 'not_null', count(*) - count(party_name) FROM parties
UNION ALL SELECT 'parties', 'direction', 'not_null', count(*) - count(direction) FROM parties
UNION ALL SELECT 'invoices', 'record_id', 'not_null', count(*) - count(record_id) FROM invoices
UNION ALL SELECT 'invoices', 'invoice_id', 'not_null', count(*) - count(invoice_id) FROM invoices
UNION ALL SELECT 'invoices', 'direction', 'not_null', count(*) - count(direction) FROM invoices
UNION ALL SELECT 'line_items', 'record_id', 'not_null', count(*) - count(record_id) FROM line_items
UNION ALL SELECT 'parties', 'party_id', 'unique', count(*)
FROM (SELECT party_id FROM parties GROUP BY party_id HAVING count(party_id) > 1)
UNION ALL SELECT 'invoices', 'record_id', 'unique', count(*)
FROM (SELECT record_id FROM invoices GROUP BY record_id HAVING count(record_id) > 1)
UNION ALL SELECT 'invoices', 'party_id', 'reference', count(party_id) FROM invoices ANTI JOIN parties USING (party_id)
UNION ALL SELECT 'line_items', 'record_id', 'reference', count(record_id)
FROM line_items ANTI JOIN invoices USING (record_id)
