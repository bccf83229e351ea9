SELECT invoices.*, coalesce(n_lines, 0) AS n_lines, coalesce(line_sum, 0) AS line_sum
FROM invoices LEFT JOIN {{line_sums}} USING (record_id)
