SELECT 'invoice_feed' AS feed, feed_id, file_name, reason, csv_record
FROM {{invoice_feed_cells}} WHERE reason IS NOT NULL
UNION ALL
SELECT 'line_feed', feed_id, file_name, reason, csv_record FROM {{line_feed_cells}} WHERE reason IS NOT NULL
