WITH flagged AS {{flag_duplicates}},
cases AS (SELECT row_number() OVER (ORDER BY priority DESC, record_id) AS case_no, * FROM {{queue}})
SELECT case_no, reason_no, record_id, cases.priority, invoice_id, party_name, invoice_amount, reason
FROM cases JOIN {{reasons}} USING (record_id)
WHERE case_no <= 10
