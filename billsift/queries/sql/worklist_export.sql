SELECT row_number() OVER (ORDER BY priority DESC, record_id) AS queue_rank,
    * REPLACE (nullif(invoice_id, '') AS invoice_id, nullif(party_name, '') AS party_name)
FROM {{job_review}}
