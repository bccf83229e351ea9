SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day,
    count(*) AS n_versions,
    count(*) FILTER (invoice_id IS NULL OR party_id IS NULL OR invoice_date IS NULL OR invoice_amount IS NULL)
        AS required_fields,
    count(*) FILTER (due_date < invoice_date) AS date_sanity,
    count(*) FILTER (po_number IS NULL) AS missing_po,
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS n_late
FROM {{versions}}
GROUP BY change_day
