WITH feed AS (
    SELECT *, ['record_id', 'qty'] AS integers, []::VARCHAR[] AS dates, ['unit_price', 'line_total'] AS amounts
    FROM line_feed
)
SELECT * FROM {{feed_cells}}
