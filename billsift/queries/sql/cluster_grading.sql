WITH edges AS (SELECT record_id_a AS a, record_id_b AS b FROM {{true_pairs}} WHERE a <> b),
labelled AS {{components}},
found AS (SELECT record_id AS id, cluster_id AS component FROM {{duplicate_clusters}}),
true_sets AS (SELECT list(id ORDER BY id) FROM labelled GROUP BY component),
found_sets AS (SELECT list(id ORDER BY id) FROM found GROUP BY component),
true_mates AS (SELECT a.id, b.id FROM labelled a JOIN labelled b USING (component) WHERE a.id < b.id),
found_mates AS (SELECT a.id, b.id FROM found a JOIN found b USING (component) WHERE a.id < b.id),
counts AS (
    SELECT (SELECT count(*) FROM found_sets) AS found_clusters,
        (SELECT count(*) FROM true_sets) AS true_clusters,
        (SELECT count(*) FROM (FROM found_sets INTERSECT FROM true_sets)) AS identical_clusters,
        (SELECT count(*) FROM found_mates) AS found_links,
        (SELECT count(*) FROM true_mates) AS true_links,
        (SELECT count(*) FROM (FROM found_mates INTERSECT FROM true_mates)) AS shared_links
)
SELECT *,
    coalesce(shared_links / nullif(found_links, 0), 0) AS "precision",
    coalesce(shared_links / nullif(true_links, 0), 0) AS recall
FROM counts
