-- 8% of a whole number of cents never ends in half a cent, so any rule for ties gives the same tax.
SELECT *, round(subtotal * 0.08, 2)::DECIMAL(38, 2) AS tax
FROM (
    SELECT record_id,
        count(*) AS n_lines,
        count(*) FILTER (qty IS NULL OR unit_price IS NULL) AS n_unpriced,
        coalesce(sum(qty::DECIMAL(20, 0) * unit_price), 0)::DECIMAL(38, 2) AS subtotal
    FROM line_items
    GROUP BY record_id
)
