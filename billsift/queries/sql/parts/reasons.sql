-- The numbered reasons that the validation findings and the pairs in `flagged` give.
WITH sides AS (
    SELECT record_id_a AS record_id, record_id_b AS other, 5 AS place, confidence FROM flagged
    UNION ALL
    SELECT record_id_b, record_id_a, 6, confidence FROM flagged
),
listed AS (
    SELECT record_id,
        check_name AS cause,
        NULL::BIGINT AS other_record_id,
        check_name || ': ' || detail AS reason,
        CASE severity WHEN 'error' THEN 0.8 ELSE 0.3 END::DOUBLE AS priority,
        list_position(['line_item_sum', 'required_fields', 'date_sanity', 'missing_po'], check_name) AS place
    FROM {{job_validate}}
    UNION ALL
    SELECT record_id,
        'duplicate',
        other,
        'duplicate: likely same bill as record ' || other
            || ' (confidence ' || printf('%.2f', confidence)::DOUBLE || ')',
        confidence,
        place
    FROM sides
)
SELECT record_id,
    row_number() OVER (PARTITION BY record_id ORDER BY place, priority DESC, other_record_id) AS reason_no,
    cause, other_record_id, reason, priority
FROM listed
