SELECT DISTINCT labels.record_id, duplicate_of, problem_type,
    c.invoice_id AS copy_number, o.invoice_id AS original_number,
    c.party_name AS copy_name, o.party_name AS original_name,
    c.invoice_date AS copy_date, o.invoice_date AS original_date,
    c.invoice_amount AS copy_amount, o.invoice_amount AS original_amount
FROM ground_truth labels JOIN invoices c ON c.record_id = labels.record_id JOIN invoices o ON o.record_id = duplicate_of
WHERE problem_family = 'duplicate'
