WITH worded AS {{worded_invoices}},
truth AS {{true_pairs}},
keyed AS (
    SELECT 'none' AS block_key, record_id, 1 AS block FROM worded
    UNION ALL SELECT 'party', record_id, dense_rank() OVER (ORDER BY party_id) FROM worded
    UNION ALL SELECT 'party_amount', record_id, dense_rank() OVER (ORDER BY party_id, invoice_amount) FROM worded
    UNION ALL
    SELECT 'party_month', record_id, dense_rank() OVER (ORDER BY party_id, year(invoice_date), month(invoice_date))
    FROM worded
    UNION ALL SELECT 'name', record_id, dense_rank() OVER (ORDER BY party_name_norm) FROM worded
),
sizes AS (SELECT block_key, count(*) AS n FROM keyed GROUP BY block_key, block),
kept AS (
    SELECT a.block_key, count(*) AS n_in_block
    FROM truth JOIN keyed a ON a.record_id = record_id_a JOIN keyed b ON b.record_id = record_id_b
    WHERE a.block_key = b.block_key AND a.block = b.block AND record_id_a <> record_id_b
    GROUP BY a.block_key
),
counts AS (
    SELECT block_key,
        coalesce(sum(n), 0)::BIGINT AS n_invoices,
        count(n) AS n_blocks,
        coalesce(max(n), 0) AS largest_block,
        coalesce(sum(n * (n - 1) // 2), 0)::BIGINT AS candidate_pairs,
        (SELECT count(*) FROM truth) AS n_true_pairs,
        coalesce(max(n_in_block), 0) AS n_kept
    FROM (SELECT unnest(['none', 'party', 'party_amount', 'party_month', 'name']) AS block_key)
        LEFT JOIN sizes USING (block_key)
        LEFT JOIN kept USING (block_key)
    GROUP BY block_key
)
SELECT *, coalesce(n_kept / nullif(n_true_pairs, 0), 0) AS recall_ceiling FROM counts
