"""DuckDB reference queries for the text jobs. They assume the time zone is set to UTC."""

from tillstream.sources.sql import sliding_windows

_WORDS = """(
    SELECT seq, arrival_ts, (generate_subscripts(words, 1) - 1)::INT AS position, unnest(words) AS word
    FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS words FROM text_lines)
    WHERE NOT regexp_full_match(line, ' +')
)"""

WORDS = f"SELECT seq, position, word FROM {_WORDS}"

WORD_COUNTS_PER_SECOND = f"""
SELECT date_trunc('second', arrival_ts) AS batch_ts, word, count(*) AS word_count FROM {_WORDS} GROUP BY ALL
"""

WORD_COUNTS_PER_WINDOW = f"""
SELECT window_start, window_end, word, count(*) AS word_count FROM {sliding_windows(_WORDS, 5, 1)} GROUP BY ALL
"""

WORD_TOTALS = f"""
SELECT word, count(*) AS word_count, min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen
FROM {_WORDS} GROUP BY word
"""

TOP_PHRASES = r"""
WITH lines AS (
    SELECT [lower(word) FOR word IN regexp_extract_all(line, '[\p{L}\p{M}\p{N}]+')] AS words
    FROM (SELECT unnest(regexp_split_to_array(text, '[\r\n]')) AS line FROM documents)
),
triples AS (SELECT unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three FROM lines),
counts AS (
    SELECT phrase_length, phrase, count(*) AS occurrences
    FROM (
        SELECT 2 AS phrase_length, one || ' ' || two AS phrase FROM triples
        UNION ALL SELECT 3, one || ' ' || two || ' ' || three FROM triples
    )
    WHERE phrase IS NOT NULL GROUP BY ALL
)
SELECT phrase_length, (row_number() OVER (PARTITION BY phrase_length ORDER BY occurrences DESC, phrase))::INT
    AS phrase_rank, phrase, occurrences
FROM counts QUALIFY phrase_rank <= 100
"""
