WITH merged AS {{merge_invoice_updates}},
earlier AS {{flag_duplicates}},
later AS (WITH invoices AS (SELECT * FROM merged) SELECT * FROM {{flag_duplicates}})
SELECT record_id_a, record_id_b,
    CASE
        WHEN earlier.confidence IS NULL THEN 'added' WHEN later.confidence IS NULL THEN 'removed' ELSE 'rescored'
    END AS change,
    earlier.confidence AS old_confidence,
    later.confidence AS new_confidence
FROM earlier FULL JOIN later USING (record_id_a, record_id_b)
WHERE old_confidence IS DISTINCT FROM new_confidence
