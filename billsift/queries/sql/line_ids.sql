SELECT row_number() OVER (
    ORDER BY record_id, description NULLS FIRST, qty NULLS FIRST, unit_price NULLS FIRST, line_total NULLS FIRST
) AS line_id, *
FROM line_items
