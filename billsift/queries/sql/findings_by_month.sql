SELECT date_trunc('month', invoice_date)::DATE AS invoice_month,
    direction,
    count(DISTINCT record_id) AS n_invoices,
    count(*) FILTER (check_name = 'line_item_sum') AS line_item_sum,
    count(*) FILTER (check_name = 'required_fields') AS required_fields,
    count(*) FILTER (check_name = 'date_sanity') AS date_sanity,
    count(*) FILTER (check_name = 'missing_po') AS missing_po,
    count(DISTINCT record_id) FILTER (severity = 'error') / count(DISTINCT record_id) AS error_rate
FROM invoices LEFT JOIN {{job_validate}} USING (record_id)
GROUP BY invoice_month, direction
