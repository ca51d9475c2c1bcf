WITH tables AS (
  SELECT page_id,
         regexp_extract_all(
           regexp_extract(html, '(?is)<table\b[^>]*>(.*?)</table\s*>', 1),
           '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1) AS table_rows
  FROM country_pages
), cells AS (
  SELECT page_id, n,
         [nullif(regexp_replace(
            replace(replace(replace(replace(replace(replace(
              regexp_replace(cell, '</?[A-Za-z][^>]*>', '', 'g'),
              '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''),
              '&amp;', '&'),
            '^\s+|\s+$', '', 'g'), '')
          FOR cell IN regexp_extract_all(markup, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>', 1)] AS v
  FROM (SELECT page_id, unnest(table_rows) AS markup, generate_subscripts(table_rows, 1) AS n
        FROM tables)
), headers AS (
  SELECT page_id, [upper(title) FOR title IN v] AS titles FROM cells WHERE n = 1
)
SELECT page_id, (n - 2)::BIGINT AS row_index,
       v[list_position(titles, 'COUNTRY')] AS country,
       v[list_position(titles, 'DIAL PREFIX')] AS dial_prefix,
       v[list_position(titles, 'ISO CODES')] AS iso_codes,
       v[list_position(titles, 'POPULATION')] AS population
FROM cells JOIN headers USING (page_id)
WHERE n > 1 AND list_contains(titles, 'COUNTRY') AND list_contains(titles, 'ISO CODES')
