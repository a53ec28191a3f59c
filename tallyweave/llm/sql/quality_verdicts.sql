WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text FROM documents),
parts AS (
    SELECT text, md5(text) AS text_key,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS filled
    FROM (SELECT DISTINCT text FROM texts)),
windows AS (
    SELECT text_key, place,
           list(word) OVER (PARTITION BY text_key ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM (SELECT text_key, unnest(words) AS word, unnest(range(len(words))) AS place FROM parts)),
repeated AS (
    SELECT text_key, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY text_key, run) > 1),
         range(5) AS steps (step)
    GROUP BY text_key),
measured AS (
    SELECT text, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(filled) - len(list_distinct(filled)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(list_sum([strlen(l) FOR l IN filled])
                    - list_sum([strlen(l) FOR l IN list_distinct(filled)]), 0) AS dup_line_bytes,
           len(list_distinct(words)) AS n_distinct_words,
           len(regexp_extract_all(text, '[A-Z]')) AS n_capitals,
           len(regexp_extract_all(text, '[A-Za-z]|[^\x00-\x7F]')) AS n_letters,
           len(regexp_extract_all(text, '!')) AS n_exclamations
    FROM parts LEFT JOIN repeated USING (text_key))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed
           AND dup_line_bytes <= 0.3 * strlen(text)
           AND n_distinct_words * n_distinct_words >= n_words
           AND word_chars BETWEEN 2 * n_words AND 20 * n_words
           AND n_symbols <= 2 + 0.2 * n_words
           AND n_letters >= 0.5 * word_chars
           AND n_capitals <= 0.6 * n_letters
           AND n_exclamations <= 2 + 0.3 * n_words AS kept
FROM texts JOIN measured USING (text)
