SELECT airport_code, airport_name, city_name, country_code, time_zone,
       TRY_CAST(regexp_extract(city_name_geo_name_id, '^ *(-?[0-9]+)(\.0+)? *$', 1) AS BIGINT)
         AS city_name_geo_name_id,
       TRY_CAST(regexp_extract(country_name_geo_name_id, '^ *(-?[0-9]+)(\.0+)? *$', 1) AS BIGINT)
         AS country_name_geo_name_id
FROM airports
WHERE country_code IS NOT NULL
