WITH invoices AS MATERIALIZED (
    SELECT * FROM {{csv_typed_scan}} QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY feed_id DESC) = 1
),
line_items AS MATERIALIZED {{csv_line_scan}}
SELECT queue.*, feed_id FROM {{job_review}} queue JOIN invoices USING (record_id)
