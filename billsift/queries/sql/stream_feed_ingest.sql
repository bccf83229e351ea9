WITH named AS (
    SELECT * FROM {{csv_typed_scan}} QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY feed_id DESC) = 1
)
SELECT * EXCLUDE (feed_id, words) REPLACE (upper(currency) AS currency), feed_id FROM {{name_keys}}
