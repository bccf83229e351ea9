WITH worded AS (SELECT * FROM {{worded_parties}} WHERE len(words) > 0)
SELECT a.party_id AS party_id_a, b.party_id AS party_id_b, a.party_name AS party_name_a, b.party_name AS party_name_b,
    CASE WHEN a.words = b.words THEN 'same_words' ELSE 'contained' END AS relation
FROM worded a JOIN worded b ON a.direction IS NOT DISTINCT FROM b.direction AND a.party_id < b.party_id
WHERE list_has_all(a.words, b.words) OR list_has_all(b.words, a.words)
