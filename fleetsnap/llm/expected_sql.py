"""Independent DuckDB reference implementations of selected queries, used to compute expected results in tests."""

ROTATED_CHATS = r"""
WITH turns AS (SELECT DISTINCT conv_id, turn, role, coalesce(text, '') AS text FROM conversations),
participants AS (SELECT DISTINCT conv_id, role AS perspective FROM turns WHERE role <> 'system'),
rendered AS (
    SELECT turns.*, perspective, coalesce(role = perspective, false) AS trained,
        '<|im_start|>' || CASE
            WHEN role = 'system' THEN 'system'
            WHEN role = perspective THEN 'assistant'
            ELSE 'user name='
                || replace(regexp_replace(coalesce(role, 'unknown'), '[\x00-\x20]', '_', 'g'), '<|', '< |')
        END || chr(10) AS header,
        header || replace(text, '<|', '< |') || '<|im_end|>' || chr(10) AS message
    FROM turns JOIN participants ON turns.conv_id IS NOT DISTINCT FROM participants.conv_id
),
placed AS (
    SELECT *, sum(length(message)) OVER (
        PARTITION BY conv_id, perspective ORDER BY turn NULLS LAST, role NULLS FIRST, text ROWS UNBOUNDED PRECEDING
    )::BIGINT - length(message) AS place
    FROM rendered
),
parts AS (
    SELECT *, place // 32768 AS part,
        place - min(place) OVER (PARTITION BY conv_id, perspective, place // 32768) AS inset
    FROM placed
)
SELECT conv_id, perspective, part, count(*)::INT AS n_turns, string_agg(message, '' ORDER BY place) AS text,
    coalesce(
        list({'start': inset + length(header), 'end': inset + length(message) - 1} ORDER BY place) FILTER (trained), []
    ) AS mask
FROM parts
GROUP BY conv_id, perspective, part
"""

REPEATED_PASSAGES = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS phrase
    FROM words
),
counted AS (SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY phrase) > 1 AS recurs FROM windows),
covered AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id AS one, other.doc_id AS other
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
