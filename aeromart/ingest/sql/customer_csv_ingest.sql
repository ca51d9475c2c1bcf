WITH trusted AS (
  SELECT file_name FROM customer_csv
  WHERE line_no = 1 AND line = 'customer_id,first_name,last_name,email,phone,country_code'
), split AS (
  SELECT *, file_name IN (SELECT file_name FROM trusted) AS has_header,
         [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
          FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS v
  FROM customer_csv
  WHERE line <> ''
), checked AS (
  SELECT file_name, line, v,
         CASE WHEN NOT has_header THEN 'bad_header'
              WHEN regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),){6}')
               AND (v[1] IS NULL
                    OR (regexp_full_match(v[1], '-?[0-9]+')
                        AND TRY_CAST(v[1] AS BIGINT) IS NOT NULL)) THEN 'ok'
              ELSE 'malformed' END AS status
  FROM split
  WHERE NOT (has_header AND line_no = 1)
)
SELECT file_name, status, NULL::VARCHAR AS bad_line, TRY_CAST(v[1] AS BIGINT) AS customer_id,
       v[2] AS first_name, v[3] AS last_name, v[4] AS email, v[5] AS phone, v[6] AS country_code
FROM checked WHERE status = 'ok'
UNION ALL
SELECT file_name, status, line, NULL, NULL, NULL, NULL, NULL, NULL
FROM checked WHERE status <> 'ok'
