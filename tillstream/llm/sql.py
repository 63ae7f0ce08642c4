"""DuckDB reference implementations of the corpus queries expressible in SQL, used by the tests to verify results."""

from tillstream.llm.quality import BOILERPLATE_PHRASES, LINK_LABEL_PATTERN

DOCUMENT_QUALITY = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS three
    FROM words WINDOW next AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) r(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM texts)
), judged AS (
    SELECT doc_id, length(line) AS chars,
        len(regexp_extract_all(line, '[|•·»›]|[\x20\x09-\x0D][>/][\x20\x09-\x0D]')) AS bars,
        CASE
            WHEN NOT regexp_matches(line, '[^\x20\x09-\x0D]') THEN NULL
            WHEN row_number() OVER (PARTITION BY doc_id, line ORDER BY place) > 1 THEN 'repeat'
            WHEN bars >= 2 AND chars <= 30 * (bars + 1) OR regexp_matches(line, '(?i)^\PL*({LINK_LABEL_PATTERN})\PL*$')
                THEN 'navigation'
            WHEN len(regexp_extract_all(line, '[#*$%&|<>!]')) > greatest(0.15::DOUBLE * chars, 2)
                OR 2 * length(regexp_extract(line, '^.*[.!?…:;。！？؟।]')) < length(rtrim(line, ' '))
                THEN 'punctuation'
            WHEN chars <= 200 AND regexp_matches(lower(line), '{"|".join(BOILERPLATE_PHRASES)}') THEN 'notice'
        END AS rule
    FROM lines
), cleaned AS (
    SELECT doc_id, count(*) FILTER (rule = 'repeat') AS n_dup_lines,
        count(*) FILTER (rule = 'navigation') AS n_navigation_lines,
        count(*) FILTER (rule = 'punctuation') AS n_punctuation_lines,
        count(*) FILTER (rule IN ('repeat', 'notice')) AS n_boilerplate_lines,
        coalesce(1 - sum(if(rule IS NULL, chars, 0)) / nullif(sum(chars), 0), 0) AS lost_share
    FROM judged GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
    coalesce(n_repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * n_words AS base_failed,
    NOT base_failed AND lost_share <= 0.4 AS kept,
    n_navigation_lines, n_punctuation_lines, n_boilerplate_lines, lost_share
FROM texts JOIN cleaned USING (doc_id) LEFT JOIN repeated USING (doc_id)
"""
