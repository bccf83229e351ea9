WITH deciding AS (
    SELECT * FROM invoice_updates
    WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id FROM invoices ANTI JOIN deciding USING (record_id)
UNION ALL
SELECT * EXCLUDE (change_id, op, changed_at, received_at), change_id FROM deciding WHERE op = 'upsert'
