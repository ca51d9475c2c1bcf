SELECT country,
       CASE WHEN regexp_matches(iso_codes, '^[A-Za-z0-9_]{2}') THEN left(iso_codes, 2) END
         AS iso_code_2_digits
FROM countries
