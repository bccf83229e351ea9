SELECT feed_id,
    cells['record_id']::BIGINT AS record_id,
    cells['description'] AS description,
    cells['qty']::BIGINT AS qty,
    cells['unit_price']::DECIMAL(18, 2) AS unit_price,
    cells['line_total']::DECIMAL(18, 2) AS line_total
FROM {{line_feed_cells}}
WHERE reason IS NULL
