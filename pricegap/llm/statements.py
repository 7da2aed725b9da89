"""The results of some corpus reports, stated independently as plain DuckDB SQL. Tests compare the two."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingled AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS goal FROM documents
    UNION
    SELECT one, goal FROM links JOIN reached ON other = doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM shingled JOIN (SELECT doc_id, min(goal) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

REPETITION_RULES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), places AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS five, count(*) OVER ahead = 5 AS is_whole
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), matches AS (
    SELECT doc_id, a.place, b.place - a.place AS shift,
        a.place - row_number() OVER (PARTITION BY doc_id, shift ORDER BY a.place) AS run
    FROM places a JOIN places b USING (doc_id, five)
    WHERE a.is_whole AND a.place <> b.place
), repeats AS (
    SELECT doc_id, min(place) AS start, count(*) + 4 AS size FROM matches GROUP BY doc_id, shift, run
), covering AS (
    SELECT doc_id, place, max(size) AS size
    FROM (SELECT doc_id, unnest(range(start, start + size)) AS place, size FROM repeats)
    GROUP BY ALL
), figures AS (
    SELECT doc_id, sum(length(word)) AS chars, count(*) FILTER (size >= 8) AS repeat_words,
        sum(IF(size >= 5, length(word), 0)) AS repeat_chars, max(size) AS longest
    FROM places LEFT JOIN covering USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND 100 * repeat_chars <= 15 * chars AND coalesce(longest, 0) <= 100 AS kept,
    coalesce(repeat_chars / chars, 0) AS covered, coalesce(longest, 0) AS longest_repeat
FROM texts LEFT JOIN figures USING (doc_id)
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY payload) AS first_page
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, i, 5))::INT + 1, 1) FOR i IN range(1, 160, 5)
    ], '') AS payload_digest,
    IF(page_id = first_page, 'response', 'revisit') AS record_type, nullif(first_page, page_id) AS refers_to
FROM payloads
"""

PASSAGE_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS is_whole
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT doc_id, word, place, is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS seen
    FROM windows
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT * FROM repeats QUALIFY NOT bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
