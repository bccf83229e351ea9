WITH named AS (SELECT * FROM parties)
SELECT * FROM {{name_keys}}
