WITH invoices AS {{versions}}
SELECT change_id, record_id, check_name, severity, detail FROM {{failed_checks}}
