SELECT record_id, row_number() OVER by_size AS line_no, description, qty, unit_price, line_total,
    CASE
        WHEN line_total IS NULL THEN 'no_total'
        WHEN qty::DECIMAL(20, 0) * unit_price <> line_total THEN 'miscalculated'
        WHEN row_number() OVER by_size > rank() OVER by_size THEN 'repeated'
    END AS hint
FROM line_items
WHERE record_id IN (SELECT record_id FROM {{summed_invoices}} WHERE invoice_amount <> line_sum)
WINDOW by_size AS (
    PARTITION BY record_id
    ORDER BY line_total DESC NULLS LAST, description NULLS LAST, qty NULLS LAST, unit_price NULLS LAST
)
