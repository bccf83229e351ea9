WITH delivered AS (
    SELECT 'invoices.csv' AS file_name, record_id, invoice_amount AS amount, party_name AS text
    FROM {{merge_invoice_updates}}
    UNION ALL
    SELECT 'line_items.csv', record_id, line_total, description FROM line_items
    UNION ALL
    SELECT 'worklist.csv', record_id, invoice_amount, reasons FROM {{stream_review_queue}}
)
SELECT file_name, count(record_id) AS n_rows, count(DISTINCT record_id) AS n_records,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount, coalesce(sum(length(text)), 0)::BIGINT AS text_chars
FROM (VALUES ('invoices.csv'), ('line_items.csv'), ('worklist.csv')) files(file_name)
    LEFT JOIN delivered USING (file_name)
GROUP BY file_name
