SELECT problem_family, problem_type, count(*) AS n_labels, count(DISTINCT record_id) AS n_records
FROM ground_truth
GROUP BY problem_family, problem_type
