WITH RECURSIVE texts AS (
    SELECT min(doc_id) AS text_id, list(doc_id) AS doc_ids, count(*) AS copies,
        regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents GROUP BY words
), shingles AS (
    SELECT DISTINCT text_id, unnest(
        [concat(array_to_string(words[place:place + 4], ' '))
         FOR place IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY text_id) AS size FROM shingles
), links AS (
    SELECT a.text_id, b.text_id AS partner
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.text_id, b.text_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached(text_id, source) AS (
    SELECT text_id, text_id FROM texts
    UNION
    SELECT partner, source FROM reached JOIN links USING (text_id) WHERE source < partner
), classes AS (
    SELECT text_id, min(source) AS class_id FROM reached GROUP BY text_id
), counts AS (
    SELECT links.text_id, sum(copies) - 1 AS n_links
    FROM links JOIN texts ON texts.text_id = partner GROUP BY links.text_id
)
SELECT unnest(doc_ids) AS doc_id, class_id,
    (sum(copies) OVER (PARTITION BY class_id))::BIGINT AS class_size, n_links::BIGINT AS n_links
FROM texts JOIN classes USING (text_id) JOIN counts USING (text_id)
