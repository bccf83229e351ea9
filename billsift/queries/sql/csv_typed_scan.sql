SELECT feed_id,
    cells['record_id']::BIGINT AS record_id,
    cells['invoice_id'] AS invoice_id,
    cells['direction'] AS direction,
    cells['party_id'] AS party_id,
    cells['party_name'] AS party_name,
    cells['invoice_date']::DATE AS invoice_date,
    cells['due_date']::DATE AS due_date,
    cells['payment_date']::DATE AS payment_date,
    cells['invoice_amount']::DECIMAL(18, 2) AS invoice_amount,
    cells['tax_amount']::DECIMAL(18, 2) AS tax_amount,
    cells['currency'] AS currency,
    cells['payment_terms'] AS payment_terms,
    cells['po_number'] AS po_number,
    cells['status'] AS status,
    cells['gl_account_code'] AS gl_account_code,
    cells['cost_center'] AS cost_center
FROM {{invoice_feed_cells}}
WHERE reason IS NULL
