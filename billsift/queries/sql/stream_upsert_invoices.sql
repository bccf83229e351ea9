SELECT * FROM {{merge_invoice_updates}}
