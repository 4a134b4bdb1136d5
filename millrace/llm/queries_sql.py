"""DuckDB reference implementations of the training-data queries that can be expressed in SQL."""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents),
windows AS (
    SELECT doc_id, place, lead(place, 2) OVER w AS last_place,
           [bare, lead(bare) OVER w, lead(bare, 2) OVER w] AS content
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines) WHERE bare <> ''
    WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY last_place IS NOT NULL),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, last_place + 1)) AS place, true AS is_removed
    FROM (FROM windows
          QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1))
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_removed IS NULL),
                if(count(line) > 0, '', NULL)) AS text,
       count(line) AS n_lines, count(is_removed) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
"""

SHINGLE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM worded),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w)
               AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id, a.size, a.size + b.size = 2 * count(*) AS is_copy
    FROM sized a JOIN sized b USING (shingle) GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION SELECT r.doc_id, other_id FROM reached r JOIN links l ON l.doc_id = r.reached_id)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(reached_id) AS component_id,
       coalesce(min(other_id) FILTER (is_copy), doc_id) AS copy_of
FROM reached LEFT JOIN links USING (doc_id) GROUP BY doc_id
"""
