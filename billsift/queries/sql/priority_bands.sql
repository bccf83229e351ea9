SELECT
    CASE
        WHEN priority >= 0.90 THEN 'duplicate (>=0.90)'
        WHEN priority >= 0.80 THEN 'validation error (0.80)'
        ELSE 'warning (<0.80)'
    END AS band,
    count(*) AS n_invoices,
    100 * count(*) / (SELECT count(*) FROM invoices) AS percent_of_ledger
FROM {{job_review}}
GROUP BY band
