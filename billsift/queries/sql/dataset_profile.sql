SELECT *, coalesce(100 * n_labels / nullif(n_invoices, 0), 0) AS labels_percent
FROM (
    SELECT (SELECT count(*) FROM parties) AS n_parties,
        (SELECT count(*) FROM invoices) AS n_invoices,
        (SELECT count(*) FROM line_items) AS n_lines,
        (SELECT count(*) FROM ground_truth) AS n_labels
)
