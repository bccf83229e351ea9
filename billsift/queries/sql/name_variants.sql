SELECT party_name, party_name_norm, count(*) AS n_invoices, count(*) OVER (PARTITION BY party_name_norm) AS n_spellings
FROM {{worded_invoices}}
WHERE party_name IS NOT NULL
GROUP BY party_name, party_name_norm
