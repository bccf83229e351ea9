WITH RECURSIVE parents AS (
    SELECT record_id_b AS record_id, min(record_id_a) AS parent_id
    FROM {{true_pairs}}
    WHERE record_id_a < record_id_b
    GROUP BY record_id_b
),
ancestors(record_id, parent_id, ancestor, steps) AS (
    SELECT record_id, parent_id, parent_id, 1::BIGINT FROM parents
    UNION ALL
    SELECT below.record_id, below.parent_id, above.parent_id, steps + 1
    FROM ancestors below JOIN parents above ON above.record_id = ancestor
)
SELECT record_id, parent_id, arg_max(ancestor, steps) AS root_id, max(steps) AS depth
FROM ancestors
GROUP BY record_id, parent_id
