WITH before AS (
  SELECT airport_code, nullif(airport_name, ''), nullif(city_name, ''), country_code
  FROM airports WHERE airport_code <> '' AND country_code <> ''
), after AS (
  SELECT airport_code, airport_name, city_name, country_code
  FROM ${airport_export_convert} WHERE airport_code <> '' AND country_code <> ''
), differing AS (
  SELECT DISTINCT airport_code
  FROM ((FROM before EXCEPT FROM after) UNION ALL (FROM after EXCEPT FROM before))
)
SELECT airport_code,
       CASE WHEN airport_code NOT IN (SELECT airport_code FROM before) THEN 'added'
            WHEN airport_code NOT IN (SELECT airport_code FROM after) THEN 'removed'
            ELSE 'changed' END AS change_type,
       (SELECT count(*) FROM flights
        WHERE departure_airport = airport_code OR destination_airport = airport_code) AS flights
FROM differing
