SELECT record_id, count(*) AS n_lines, coalesce(sum(line_total), 0)::DECIMAL(28, 2) AS line_sum
FROM line_items
GROUP BY record_id
