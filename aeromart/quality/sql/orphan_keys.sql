WITH used(reference, kind, key_value) AS (
  SELECT 'bookings.flight_id', 'flight', flight_id::VARCHAR FROM bookings
  UNION ALL SELECT 'bookings.customer_id', 'customer', customer_id::VARCHAR FROM bookings
  UNION ALL SELECT 'flights.departure_airport', 'airport', departure_airport FROM flights
  UNION ALL SELECT 'flights.destination_airport', 'airport', destination_airport FROM flights
  UNION ALL SELECT 'airports.country_code', 'country', country_code FROM airports
  UNION ALL SELECT 'airline_customers.country_code', 'country', country_code FROM airline_customers
), known(kind, key_value) AS (
  SELECT 'flight', flight_id::VARCHAR FROM flights
  UNION ALL SELECT 'customer', customer_id::VARCHAR FROM airline_customers
  UNION ALL SELECT 'airport', airport_code FROM airports WHERE country_code IS NOT NULL
  UNION ALL SELECT 'country', iso_code_2_digits FROM ${clean_countries}
)
SELECT reference, key_value, count(*) AS row_count
FROM used ANTI JOIN known USING (kind, key_value)
GROUP BY ALL
