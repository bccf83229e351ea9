WITH counts AS (
    SELECT party_id,
        count(DISTINCT record_id) AS n_invoices,
        count(DISTINCT record_id) FILTER (cause = 'duplicate') AS n_duplicates,
        count(DISTINCT record_id) FILTER (cause NOT IN ('duplicate', 'missing_po')) AS n_errors,
        count(DISTINCT record_id) FILTER (cause = 'missing_po') AS n_warnings,
        count(DISTINCT record_id) FILTER (cause IS NOT NULL) AS n_review,
        n_review / n_invoices AS review_rate,
        coalesce(max(priority), 0) AS max_priority
    FROM invoices LEFT JOIN {{queue_reasons}} USING (record_id)
    GROUP BY party_id
)
SELECT party_id, party_name AS master_name, counts.* EXCLUDE (party_id) FROM counts LEFT JOIN parties USING (party_id)
