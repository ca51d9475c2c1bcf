WITH names AS (
  SELECT iso_code_2_digits AS country_code, min(country) AS country
  FROM ${clean_countries} GROUP BY ALL
), members AS (
  SELECT airport_code, airport_name, country
  FROM ${clean_airports} LEFT JOIN names USING (country_code)
  QUALIFY row_number() OVER (
    PARTITION BY airport_code ORDER BY country_code NULLS LAST, airport_name NULLS LAST
  ) = 1
), people AS (
  SELECT customer_id, country FROM airline_customers LEFT JOIN names USING (country_code)
)
SELECT s.booking_id,
       s.booking_timestamp::DATE AS booking_date, s.departing_timestamp::DATE AS departure_date,
       dep.airport_code AS dep_airport_code, dep.airport_name AS dep_airport_name,
       dep.country AS dep_country,
       des.airport_code AS des_airport_code, des.airport_name AS des_airport_name,
       des.country AS des_country,
       people.customer_id, people.country, s.flight_class, s.quantity, s.paid AS revenue
FROM (SELECT DISTINCT * FROM ${priced_sales}) s
LEFT JOIN members dep ON dep.airport_code = s.departure_airport
LEFT JOIN members des ON des.airport_code = s.destination_airport
LEFT JOIN people ON people.customer_id = s.customer_id
