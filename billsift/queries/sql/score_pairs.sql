WITH worded AS {{worded_invoices}},
compared AS (
    SELECT review_id, a, b
    FROM pair_reviews JOIN worded a ON a.record_id = record_id_a JOIN worded b ON b.record_id = record_id_b
)
SELECT * FROM {{scores}}
