-- Numbering an invoice's identical lines turns the multisets into sets.
WITH numbered AS (
    SELECT record_id, (description, qty, unit_price, line_total) AS line,
        row_number() OVER (PARTITION BY record_id, description, qty, unit_price, line_total) AS occurrence
    FROM line_items
),
counted AS (
    SELECT record_id_a, record_id_b, confidence,
        (SELECT count(*) FROM line_items WHERE record_id = record_id_a) AS lines_a,
        (SELECT count(*) FROM line_items WHERE record_id = record_id_b) AS lines_b,
        count(b.record_id) AS shared_lines
    FROM {{flag_duplicates}}
        LEFT JOIN numbered a ON a.record_id = record_id_a
        LEFT JOIN numbered b
            ON b.record_id = record_id_b AND a.line IS NOT DISTINCT FROM b.line AND a.occurrence = b.occurrence
    GROUP BY record_id_a, record_id_b, confidence
)
SELECT *, coalesce(shared_lines / nullif(lines_a + lines_b - shared_lines, 0), 0) AS overlap FROM counted
