-- The rows of `texts`, which have number_a, number_b, words_a and words_b, with the unrounded id_sim and name_sim.
-- `ends` holds, for each length, the earliest place in the second text at which a common subsequence can end.
SELECT * EXCLUDE (shared, s, x, y, ratios),
    ratios[1] AS id_sim,
    CASE WHEN len(words_a) = 0 OR len(words_b) = 0 THEN 0 ELSE list_max(ratios[2:]) END AS name_sim
FROM (
    SELECT *, list_transform(
        [[coalesce(number_a, ''), coalesce(number_b, '')], [s, x], [s, y], [x, y]],
        lambda two: 2 * CASE
            WHEN starts_with(two[2], two[1]) THEN length(two[1])
            ELSE len(list_reduce(
                list_transform(range(0, length(two[1]) + 1), lambda place: [place]),
                lambda ends, place: [0] || list_filter(
                    list_transform(ends, lambda reached, k: least(
                        ends[k + 1],
                        reached + nullif(strpos(substr(two[2], reached + 1), substr(two[1], place[1], 1)), 0)
                    )),
                    lambda reached: reached IS NOT NULL
                )
            )) - 1
        END / greatest(length(two[1]) + length(two[2]), 1)
    ) AS ratios
    FROM (
        SELECT *,
            array_to_string(shared, ' ') AS s,
            array_to_string(shared || list_filter(words_a, lambda word: word NOT IN words_b), ' ') AS x,
            array_to_string(shared || list_filter(words_b, lambda word: word NOT IN words_a), ' ') AS y
        FROM (SELECT *, list_filter(words_a, lambda word: word IN words_b) AS shared FROM texts)
    )
)
