WITH texts AS (
  SELECT row_number() OVER () AS number, kind, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
  ) AS words
  FROM (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
  )
), windows AS (
  SELECT kind, id, start, list(word) OVER ten AS words
  FROM (
    SELECT number, kind, id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts
  )
  WINDOW ten AS (PARTITION BY number ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), item_windows AS (
  SELECT DISTINCT id::VARCHAR AS item_id, len(words) AS size, array_to_string(words, ' ') AS phrase
  FROM windows
  WHERE kind = 'item' AND (len(words) = 10 OR start = 0)
), document_windows AS (
  SELECT id, start, size, array_to_string(words[1:size], ' ') AS phrase
  FROM windows JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words)
  WHERE kind = 'document'
), hits AS (
  SELECT id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
         string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
  FROM (
    SELECT id, item_id, unnest(range(start, start + size)) AS position
    FROM document_windows JOIN item_windows USING (size, phrase)
  )
  GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE kind = 'document'
