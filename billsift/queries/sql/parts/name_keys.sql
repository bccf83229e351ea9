-- The rows of `named`, with the key and the word set of their party_name.
SELECT * EXCLUDE (kept),
    array_to_string(kept, ' ') AS party_name_norm,
    list_sort(list_distinct(coalesce(kept, []))) AS words
FROM (
    SELECT *, list_filter(
        regexp_extract_all(lower(party_name), '[a-z0-9]+'),
        lambda word: word NOT IN (
            'ltd', 'limited', 'inc', 'incorporated', 'corp', 'corporation',
            'llc', 'co', 'company', 'and', 'group', 'holdings'
        )
    ) AS kept
    FROM named
)
