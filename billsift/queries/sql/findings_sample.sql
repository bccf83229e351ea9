SELECT * FROM {{job_validate}}
ORDER BY list_position(['line_item_sum', 'required_fields', 'date_sanity', 'missing_po'], check_name), record_id
LIMIT 6
