SELECT record_id, check_name, severity, detail FROM {{failed_checks}}
