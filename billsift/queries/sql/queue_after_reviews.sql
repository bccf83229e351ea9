WITH flagged AS (
    SELECT *
    FROM {{flag_duplicates}}
        ANTI JOIN {{standing_verdicts}} ON record_id_a = low_id AND record_id_b = high_id AND verdict = 'distinct'
)
SELECT * FROM {{queue}}
