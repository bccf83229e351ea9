WITH compared AS (
    SELECT a.change_id, a, b
    FROM {{versions}} a JOIN {{worded_invoices}} b ON a.party_id IS NOT DISTINCT FROM b.party_id
    WHERE a.record_id <> b.record_id
)
SELECT change_id, record_id_b AS matched_record_id, record_id_a AS record_id,
    id_sim, name_sim, amount_sim, date_sim, confidence
FROM {{scores}}
WHERE confidence >= 0.90
