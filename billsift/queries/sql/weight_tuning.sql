WITH grid AS (
    SELECT w_id, w_name, w_amount, 100 - w_id - w_name - w_amount AS w_date
    FROM range(5, 100, 5) ids(w_id), range(5, 100, 5) names(w_name), range(5, 100, 5) amounts(w_amount)
    WHERE w_date > 0
),
tallies AS (
    SELECT COLUMNS('(.*_sim)')::DECIMAL(9, 4) AS "\1", count(*) AS n, sum(label) AS n_true
    FROM {{label_pairs}}
    GROUP BY ALL
),
counts AS (
    SELECT grid.*, coalesce(sum(n), 0)::BIGINT AS flagged, coalesce(sum(n_true), 0)::BIGINT AS true_positives
    FROM grid LEFT JOIN tallies ON w_id * id_sim + w_name * name_sim + w_amount * amount_sim + w_date * date_sim >= 90
    GROUP BY ALL
)
SELECT *, coalesce(2 * true_positives / nullif(flagged + (SELECT count(*) FROM {{true_pairs}}), 0), 0) AS f1 FROM counts
