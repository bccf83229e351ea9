-- Each distinct record of `feed` with a map of its cells by name, and the reason, if any, to reject it.
-- `feed` lists the names of its integers, dates and amounts.
WITH split AS (
    SELECT *, list_transform([csv_header, csv_record], lambda line: CASE
        WHEN line <> '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        )
    END) AS lines
    FROM (SELECT DISTINCT * FROM feed)
),
bound AS (
    SELECT *, CASE
        WHEN len(lines[1]) = len(lines[2]) AND list_unique(lines[1]) = len(lines[1])
            THEN map(lines[1], list_transform(lines[2], lambda cell: nullif(cell, '')))
    END AS cells
    FROM split
)
SELECT feed_id, file_name, csv_record, cells, CASE
    WHEN cells IS NULL THEN 'shape'
    WHEN cells['record_id'] IS NULL OR false IN list_transform(integers, lambda name: cells[name] IS NULL
        OR regexp_full_match(cells[name], '-?[0-9]+') AND try_cast(cells[name] AS BIGINT) IS NOT NULL
    ) THEN 'integer'
    WHEN false IN list_transform(dates, lambda name: cells[name] IS NULL
        OR length(cells[name]) = 10 AND try_cast(cells[name] AS DATE)::VARCHAR IS NOT DISTINCT FROM cells[name]
    ) THEN 'date'
    WHEN false IN list_transform(amounts, lambda name: cells[name] IS NULL
        OR regexp_full_match(cells[name], '-?[0-9]{1,16}(\.[0-9]{1,2})?')
    ) THEN 'money'
END AS reason
FROM bound
