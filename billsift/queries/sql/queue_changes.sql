SELECT record_id,
    CASE
        WHEN earlier.priority IS NULL THEN 'entered' WHEN later.priority IS NULL THEN 'left' ELSE 'changed'
    END AS change,
    earlier.priority AS old_priority,
    later.priority AS new_priority,
    later.reasons AS new_reasons
FROM {{job_review}} earlier FULL JOIN {{stream_review_queue}} later USING (record_id)
WHERE earlier.priority IS DISTINCT FROM later.priority OR earlier.reasons IS DISTINCT FROM later.reasons
