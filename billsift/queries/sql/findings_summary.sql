SELECT coalesce(check_name, 'all') AS check_name, coalesce(severity, 'all') AS severity, n_findings, n_invoices
FROM (
    SELECT check_name, severity, count(*) AS n_findings, count(DISTINCT record_id) AS n_invoices
    FROM {{job_validate}}
    GROUP BY GROUPING SETS ((check_name, severity), ())
)
