WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), words AS (
    SELECT lang, piece_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (
        SELECT lang, row_number() OVER () AS piece_no,
            regexp_extract_all(piece, '[^\x20\x09]+') AS words
        FROM pieces)
), ahead AS (
    SELECT lang, list(word) OVER (
        PARTITION BY piece_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS words
    FROM words
), counts AS (
    SELECT lang, words[1:length] AS words, count(*) AS a
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS length FROM ahead)
    GROUP BY ALL HAVING count(*) >= 30
), candidates AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM counts WHERE len(words) > 1
), cuts AS (
    SELECT c.lang, c.phrase, c.a, head.a AS l, rest.a AS r,
        (2000000 * c.a::HUGEINT // (head.a + rest.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[1:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = c.lang AND len(longer.words) > len(c.words) AND 100 * longer.a >= 80 * c.a
            AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts JOIN (SELECT lang, count(*) AS n FROM words GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
