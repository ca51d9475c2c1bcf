WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), windows AS (
  SELECT doc_id, start, string_agg(word, ' ') OVER five AS words
  FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
  WINDOW five AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
  QUALIFY count(*) OVER five = 5
), repeats AS (
  SELECT doc_id, count(DISTINCT position) AS n_repeat_words
  FROM (
    SELECT doc_id, unnest(range(start, start + 5)) AS position
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1)
  )
  GROUP BY doc_id
), counts AS (
  SELECT doc_id,
         len(words) AS n_words,
         length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
         len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
         [line FOR line IN string_split(text, chr(10))
           IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
         coalesce(n_repeat_words, 0) AS n_repeat_words
  FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM counts
