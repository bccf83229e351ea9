WITH merged AS {{merge_invoice_updates}},
verdicts AS (
    SELECT * FROM {{standing_verdicts}}
    WHERE low_id IN (SELECT record_id FROM merged) AND high_id IN (SELECT record_id FROM merged)
),
edges AS (SELECT low_id AS a, high_id AS b FROM verdicts WHERE verdict = 'duplicate'),
doubted AS (
    WITH invoices AS (SELECT * FROM merged)
    SELECT record_id FROM {{job_validate}}
    UNION
    SELECT unnest([record_id_a, record_id_b])
    FROM {{flag_duplicates}} ANTI JOIN verdicts ON record_id_a = low_id AND record_id_b = high_id
),
billed AS (
    SELECT *, first_value(record_id) OVER (
        PARTITION BY coalesce(component, record_id) ORDER BY payment_date NULLS LAST, record_id
    ) AS kept_record_id
    FROM merged LEFT JOIN {{components}} ON id = record_id
)
SELECT record_id, party_id, invoice_amount, currency, kept_record_id, CASE
    WHEN payment_date IS NOT NULL AND kept_record_id <> record_id THEN 'recover'
    WHEN kept_record_id <> record_id THEN 'block'
    WHEN payment_date IS NOT NULL THEN 'settled'
    WHEN record_id IN (SELECT record_id FROM doubted) THEN 'hold'
    ELSE 'release'
END AS action
FROM billed
WHERE direction = 'AP'
