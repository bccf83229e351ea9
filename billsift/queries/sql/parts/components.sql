-- Each id in `edges` (a, b) with the lowest id that it can reach.
WITH RECURSIVE steps AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach(id, reached) AS (
    SELECT a, a FROM steps
    UNION
    SELECT id, b FROM reach JOIN steps ON a = reached
)
SELECT id, min(reached) AS component FROM reach GROUP BY id
