"""What six of the queries return, stated once more in plain, brute-force DuckDB SQL. The tests compare the two."""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
),
hashed AS (SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM payloads)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[place : place + 4])::INTEGER + 1] FOR place IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM hashed
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', words[place], words[place + 1], words[place + 2], words[place + 3], words[place + 4])
        FOR place IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS id_a, b.doc_id AS id_b
    FROM sized AS a JOIN sized AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT id_b, other FROM reached JOIN links ON doc_id = id_a
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, regexp_replace(
        translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'
    ) AS key
    FROM lines
),
boilerplate AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (SELECT *, coalesce(keeper = doc_id, true) AS stays FROM keyed LEFT JOIN boilerplate USING (key))
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (NOT stays) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (stays), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

RANKED_DOCUMENTS_SQL = r"""
WITH texts AS (SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark),
terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
),
counts AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        sum(count(*)) OVER (PARTITION BY doc_id) AS n
    FROM terms
    WHERE item_id IS NULL
    GROUP BY doc_id, term
),
corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM counts),
scored AS (
    SELECT item_id, counts.doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_documents // n_terms)))
    )::BIGINT AS score
    FROM terms JOIN counts USING (term), corpus
    WHERE item_id IS NOT NULL
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 10
"""

RULE_VERDICTS_SQL = r"""
WITH worded AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
        regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM worded)
    WHERE len(words) > 0
),
counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalised) AS n_holders,
        n_holders > 20 OR n_holders > 3 AND 2 * n_holders > count(DISTINCT doc_id) OVER (PARTITION BY source) AS goes
    FROM lines
),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_repeated, count(*) FILTER (goes) AS n_gone,
        sum(len(words)) FILTER (goes) AS words_gone
    FROM counted
    GROUP BY doc_id
),
repeats AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS start, unnest([
            concat_ws(' ', words[place], words[place + 1], words[place + 2], words[place + 3], words[place + 4])
            FOR place IN range(1, len(words) - 3)
        ]) AS run
        FROM worded
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT start + shift) AS n_covered FROM repeats, range(5) shifts(shift) GROUP BY doc_id
),
judged AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        coalesce(n_repeated, 0) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        coalesce(n_gone, 0) AS n_removed_lines,
        coalesce(words_gone, 0) AS n_removed_words,
        n_removed_lines > 0 AND n_words - n_removed_words < greatest(10, n_words / 4) AS depleted
    FROM worded LEFT JOIN by_line USING (doc_id) LEFT JOIN covered USING (doc_id)
)
SELECT * EXCLUDE (n_removed_lines, n_removed_words, depleted), NOT (base_failed OR depleted) AS kept,
    n_removed_lines, n_removed_words, depleted
FROM judged
"""

FILTER_INTERACTIONS_SQL = r"""
WITH worded AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT coalesce(source, '') AS part, quality, toxic, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * list_unique(words) < 65 * len(words), 'B', ''),
        if(100 * length(regexp_replace(body, '[^A-Z]', '', 'g')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM worded LEFT JOIN labels USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique(string_split(filter_order, '')) = 5
),
applied AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') = failed AS survived
    FROM judged, orders, range(1, 6) steps(step)
)
SELECT
    part,
    filter_order,
    step::INTEGER AS step,
    count(*) FILTER (survived AND NOT fails) AS kept,
    count(*) FILTER (survived AND fails) AS removed,
    count(*) FILTER (fails AND NOT survived) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (survived AND fails AND quality = 1) AS good_lost,
    count(*) FILTER (survived AND fails AND toxic = 1) AS toxic_lost,
    sum(removed) OVER (PARTITION BY part, letter) AS shapley
FROM applied
GROUP BY part, filter_order, step, letter
"""
