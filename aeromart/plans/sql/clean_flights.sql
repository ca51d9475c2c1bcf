SELECT *
FROM flights
WHERE departure_airport <> '' AND destination_airport <> ''
  AND departure_airport <> destination_airport
  AND CASE flight_class
        WHEN 'Economy' THEN price_baht BETWEEN 1000 AND 30000
        WHEN 'Business' THEN price_baht BETWEEN 10000 AND 100000
        WHEN 'First' THEN price_baht BETWEEN 30000 AND 200000
      END
