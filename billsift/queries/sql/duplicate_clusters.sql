WITH edges AS (SELECT record_id_a AS a, record_id_b AS b FROM {{flag_duplicates}}),
members AS {{components}},
pair_counts AS (SELECT component, count(*) AS cluster_pairs FROM edges JOIN members ON id = a GROUP BY component)
SELECT id AS record_id, component AS cluster_id, count(*) OVER (PARTITION BY component) AS cluster_size, cluster_pairs,
    id = component AS is_original
FROM members JOIN pair_counts USING (component)
