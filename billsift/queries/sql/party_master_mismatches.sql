WITH texts AS (
    SELECT bill, master, '' AS number_a, '' AS number_b, bill.words AS words_a, master.words AS words_b
    FROM {{worded_invoices}} bill JOIN {{worded_parties}} master ON bill.party_id = master.party_id
)
SELECT record_id, 'unknown_party' AS issue, party_id, party_id AS invoice_value, NULL::VARCHAR AS master_value
FROM invoices ANTI JOIN parties USING (party_id) WHERE party_id IS NOT NULL
UNION ALL
SELECT bill.record_id, 'party_name', bill.party_id, bill.party_name, master.party_name
FROM {{text_signals}}
WHERE printf('%.4f', name_sim)::DOUBLE < 0.5 AND bill.party_name IS NOT NULL AND master.party_name IS NOT NULL
UNION ALL
SELECT bill.record_id, 'direction', bill.party_id, bill.direction, master.direction
FROM texts WHERE bill.direction <> master.direction
UNION ALL
SELECT bill.record_id, 'payment_terms', bill.party_id, bill.payment_terms, master.default_payment_terms
FROM texts WHERE bill.payment_terms <> master.default_payment_terms
