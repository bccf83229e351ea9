WITH worded AS {{worded_invoices}},
pairs AS (
    SELECT a, b, 60 AS decay_days
    FROM worded a JOIN worded b
        ON a.party_id IS NOT DISTINCT FROM b.party_id
        AND a.direction IS NOT DISTINCT FROM b.direction
        AND upper(a.currency) IS NOT DISTINCT FROM upper(b.currency)
    WHERE a.record_id < b.record_id
),
blended AS (
    SELECT *,
        0.30 * id_sim + 0.10 * name_sim + 0.40 * amount_sim + 0.20 * date_sim AS confidence
    FROM {{signals}}
)
SELECT * FROM {{rounded_scores}} WHERE confidence >= 0.85
