-- A pair with different amounts scores 0.75 at most.
WITH worded AS {{worded_invoices}},
compared AS (
    SELECT a, b
    FROM worded a JOIN worded b ON a.invoice_amount IS NOT DISTINCT FROM b.invoice_amount
    WHERE a.party_id IS DISTINCT FROM b.party_id AND a.record_id < b.record_id
)
SELECT * FROM {{scores}} WHERE confidence >= 0.90
