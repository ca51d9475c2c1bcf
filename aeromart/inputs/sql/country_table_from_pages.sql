SELECT country, left(iso_codes, 2) AS iso_code_2_digits, fetched_at AS last_seen,
       count(DISTINCT left(iso_codes, 2)) OVER (PARTITION BY country) AS codes_seen,
       count(DISTINCT page_id) OVER (PARTITION BY country) AS pages
FROM ${country_page_extract} JOIN country_pages USING (page_id)
WHERE country IS NOT NULL AND regexp_matches(iso_codes, '^[A-Za-z0-9_]{2}')
QUALIFY row_number() OVER (
  PARTITION BY country ORDER BY fetched_at DESC NULLS LAST, page_id DESC, row_index DESC) = 1
