-- The rows of `pairs`, whose structs a and b are worded invoices, with the four unrounded signals.
WITH texts AS (
    SELECT *, a.invoice_id AS number_a, b.invoice_id AS number_b, a.words AS words_a, b.words AS words_b FROM pairs
)
SELECT * EXCLUDE (a, b, number_a, number_b, words_a, words_b, id_sim, name_sim),
    a.record_id AS record_id_a,
    b.record_id AS record_id_b,
    id_sim,
    name_sim,
    (a.invoice_amount IS NOT DISTINCT FROM b.invoice_amount)::DOUBLE AS amount_sim,
    greatest(1 - abs(a.invoice_date - b.invoice_date) / decay_days, 0) AS date_sim
FROM {{text_signals}}
