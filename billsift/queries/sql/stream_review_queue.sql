WITH merged AS {{merge_invoice_updates}}
SELECT * FROM (WITH invoices AS (SELECT * FROM merged) SELECT * FROM {{job_review}})
