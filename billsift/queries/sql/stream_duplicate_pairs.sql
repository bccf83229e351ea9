WITH versions AS {{versions}},
compared AS (
    SELECT a.change_id AS change_id_a, b.change_id AS change_id_b, a, b
    FROM versions a JOIN versions b ON a.party_id IS NOT DISTINCT FROM b.party_id AND a.record_id < b.record_id
)
SELECT change_id_a, change_id_b, record_id_a, record_id_b, confidence FROM {{scores}} WHERE confidence >= 0.90
