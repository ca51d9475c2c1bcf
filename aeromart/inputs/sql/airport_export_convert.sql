WITH well_formed AS (
  SELECT regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^";]*);', 1) AS fields
  FROM airport_export
  WHERE line_no <> 1 AND regexp_full_match(line || ';', '(?:(?:"(?:[^"]|"")*"|[^";]*);){9}')
), unquoted AS (
  SELECT [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
          FOR f IN fields] AS v
  FROM well_formed
)
SELECT v[1] AS airport_code, v[2] AS airport_name, v[3] AS city_name, v[4] AS country_name,
       v[5] AS country_code, v[6] AS time_zone, v[7] AS city_name_geo_name_id,
       v[8] AS country_name_geo_name_id, v[9] AS coordinates
FROM unquoted
