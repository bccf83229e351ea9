SELECT record_id,
    CASE payment_terms
        WHEN 'Net 15' THEN 15
        WHEN 'Net 30' THEN 30
        WHEN 'Net 45' THEN 45
        WHEN 'Net 60' THEN 60
        WHEN 'Due on receipt' THEN 0
    END::BIGINT AS term_days,
    invoice_date + term_days::INTEGER AS expected_due_date,
    due_date - expected_due_date AS days_off
FROM invoices
