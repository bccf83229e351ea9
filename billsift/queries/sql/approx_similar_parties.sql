WITH worded AS {{worded_parties}},
texts AS (
    SELECT a.party_id AS party_id_a, b.party_id AS party_id_b,
        '' AS number_a, '' AS number_b, a.words AS words_a, b.words AS words_b
    FROM worded a JOIN worded b ON a.direction IS NOT DISTINCT FROM b.direction AND a.party_id < b.party_id
),
scored AS MATERIALIZED (
    SELECT party_id_a, party_id_b, printf('%.4f', name_sim)::DOUBLE AS name_sim FROM {{text_signals}}
)
SELECT * FROM scored WHERE name_sim >= 0.90 AND name_sim < 1
