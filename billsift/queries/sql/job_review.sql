WITH flagged AS {{flag_duplicates}}
SELECT * FROM {{queue}}
