"""DuckDB reference SQL for the word count queries."""

from millrace.plans.sql_parts import decode_utf8, split_words

OCCURRENCES_CTE = f"""
occurrences AS (
    SELECT partition_no, msg_offset, msg_time, unnest(words) AS word,
           generate_subscripts(words, 1)::INT - 1 AS word_no
    FROM (SELECT *, {split_words(decode_utf8("msg_value"))} AS words FROM posts))
"""

DOCUMENT_WORD_COUNTS = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({split_words("text")}) AS word FROM documents)
GROUP BY word
"""

NUMBERED_WORDS = f"""
WITH {OCCURRENCES_CTE} SELECT partition_no, msg_offset, word_no, word FROM occurrences
"""

POST_WORD_COUNTS = (
    f"WITH {OCCURRENCES_CTE} SELECT word, count(*) AS n FROM occurrences GROUP BY word"
)

REQUEST_RESPONSES = f"""
SELECT request_id, word, coalesce(c.n, 0) AS n,
       json_object(word, coalesce(c.n, 0))::VARCHAR AS reply
FROM count_requests LEFT JOIN ({POST_WORD_COUNTS}) c USING (word)
WHERE word IS NOT NULL
"""

REQUEST_RESPONSES_AS_OF = f"""
WITH {OCCURRENCES_CTE},
totals AS (
    SELECT word, msg_time, sum(count(*)) OVER (PARTITION BY word ORDER BY msg_time) AS n
    FROM occurrences GROUP BY word, msg_time)
SELECT request_id, r.word, coalesce(n, 0)::BIGINT AS n
FROM count_requests r ASOF LEFT JOIN totals t ON r.word = t.word AND r.requested_at >= t.msg_time
WHERE r.word IS NOT NULL
"""

TRENDING_WORDS = f"""
WITH {OCCURRENCES_CTE},
daily AS (SELECT msg_time::DATE AS post_date, word, count(*) AS n FROM occurrences GROUP BY ALL),
compared AS (
    SELECT d.*, coalesce(p.n, 0) AS previous_n
    FROM daily d LEFT JOIN daily p ON p.word = d.word AND p.post_date = d.post_date - 1)
SELECT post_date,
       row_number() OVER (PARTITION BY post_date ORDER BY (n + 10) / (previous_n + 10) DESC, word)
           ::INT AS rank_no,
       word, n, previous_n
FROM compared WHERE n > previous_n QUALIFY rank_no <= 20
"""
