WITH judged AS (SELECT confidence, verdict FROM {{standing_verdicts}} JOIN {{score_pairs}} USING (review_id)),
counts AS (
    SELECT threshold, count(*) AS flagged, count(*) FILTER (verdict = 'duplicate') AS confirmed,
        (SELECT count(*) FROM judged WHERE verdict = 'duplicate') AS all_confirmed
    FROM (SELECT DISTINCT confidence AS threshold FROM judged) JOIN judged ON confidence >= threshold
    GROUP BY threshold
)
SELECT threshold, flagged, confirmed,
    confirmed / flagged AS "precision",
    coalesce(confirmed / nullif(all_confirmed, 0), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM counts
