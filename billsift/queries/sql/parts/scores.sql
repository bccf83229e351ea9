-- The rows of `compared`, whose structs a and b are worded invoices, scored with the default settings.
WITH pairs AS (SELECT *, 30 AS decay_days FROM compared),
blended AS (
    SELECT *,
        0.40 * id_sim + 0.20 * name_sim + 0.25 * amount_sim + 0.15 * date_sim AS confidence
    FROM {{signals}}
)
SELECT * FROM {{rounded_scores}}
