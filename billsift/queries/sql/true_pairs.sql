SELECT DISTINCT least(record_id, duplicate_of) AS record_id_a, greatest(record_id, duplicate_of) AS record_id_b
FROM ground_truth
WHERE problem_family = 'duplicate' AND duplicate_of IS NOT NULL
