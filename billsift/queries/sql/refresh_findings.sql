WITH merged AS {{merge_invoice_updates}},
earlier AS {{job_validate}},
later AS (WITH invoices AS (SELECT * FROM merged) SELECT * FROM {{job_validate}})
SELECT record_id, check_name,
    CASE WHEN earlier.detail IS NULL THEN 'opened' WHEN later.detail IS NULL THEN 'closed' ELSE 'changed' END AS change,
    earlier.detail AS old_detail,
    later.detail AS new_detail
FROM earlier FULL JOIN later USING (record_id, check_name)
WHERE old_detail IS DISTINCT FROM new_detail
