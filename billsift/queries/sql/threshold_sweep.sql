WITH thresholds AS (SELECT unnest([0.95, 0.90, 0.85, 0.80, 0.75, 0.70, 0.65, 0.60, 0.50])::DOUBLE AS threshold),
counts AS (
    SELECT threshold, count(label) AS flagged, count(*) FILTER (label = 1) AS true_positives,
        (SELECT count(*) FROM {{true_pairs}}) AS n_true
    FROM thresholds LEFT JOIN {{label_pairs}} ON confidence >= threshold
    GROUP BY threshold
),
rates AS (
    SELECT *,
        coalesce(true_positives / nullif(flagged, 0), 0) AS p,
        coalesce(true_positives / nullif(n_true, 0), 0) AS r
    FROM counts
)
SELECT threshold, flagged, true_positives,
    flagged - true_positives AS false_positives,
    n_true - true_positives AS missed,
    printf('%.4f', p)::DOUBLE AS "precision",
    printf('%.4f', r)::DOUBLE AS recall,
    printf('%.4f', coalesce(2 * p * r / nullif(p + r, 0), 0))::DOUBLE AS f1
FROM rates
