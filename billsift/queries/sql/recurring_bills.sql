WITH series AS (
    SELECT party_id, invoice_amount, count(*) AS n_invoices, count(DISTINCT invoice_date) AS n_dates,
        min(invoice_date) AS first_date, max(invoice_date) AS last_date
    FROM invoices
    WHERE invoice_date IS NOT NULL
    GROUP BY party_id, invoice_amount
),
gaps AS (
    SELECT party_id, invoice_amount, min(later.invoice_date) - earlier.invoice_date AS gap,
        quantile_disc(gap, 0.5) OVER (PARTITION BY party_id, invoice_amount) AS interval_days
    FROM invoices earlier JOIN invoices later USING (party_id, invoice_amount)
    WHERE earlier.invoice_date < later.invoice_date
    GROUP BY party_id, invoice_amount, earlier.invoice_date
)
SELECT series.*, interval_days, count(*) FILTER (abs(gap - interval_days) <= 3) / count(*) AS regularity
FROM series JOIN gaps USING (party_id, invoice_amount)
WHERE n_dates >= 4 AND interval_days >= 7
GROUP BY ALL
HAVING regularity >= 0.75
