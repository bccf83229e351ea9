WITH tricks AS (SELECT unnest(['exact_duplicate', 'leading_zero', 'reworded_vendor', 'tweaked_number']) AS trick)
SELECT trick, count(record_id) AS planted, count(fuzzy.record_id_a) AS caught, count(exact.record_id_a) AS exact_caught
FROM tricks
    LEFT JOIN ground_truth ON problem_type = trick AND problem_family = 'duplicate'
    LEFT JOIN {{flag_duplicates}} fuzzy
        ON fuzzy.record_id_a = least(record_id, duplicate_of) AND fuzzy.record_id_b = greatest(record_id, duplicate_of)
    LEFT JOIN {{exact_match_pairs}} exact
        ON exact.record_id_a = least(record_id, duplicate_of) AND exact.record_id_b = greatest(record_id, duplicate_of)
GROUP BY trick
