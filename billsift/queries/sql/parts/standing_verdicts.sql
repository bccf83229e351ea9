SELECT least(record_id_a, record_id_b) AS low_id, greatest(record_id_a, record_id_b) AS high_id, review_id, verdict
FROM pair_reviews
WHERE verdict IN ('duplicate', 'distinct') AND record_id_a <> record_id_b
QUALIFY row_number() OVER (PARTITION BY low_id, high_id ORDER BY reviewed_at DESC, review_id DESC) = 1
