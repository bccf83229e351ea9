WITH feed AS (
    SELECT *,
        ['record_id'] AS integers,
        ['invoice_date', 'due_date', 'payment_date'] AS dates,
        ['invoice_amount', 'tax_amount'] AS amounts
    FROM invoice_feed
)
SELECT * FROM {{feed_cells}}
