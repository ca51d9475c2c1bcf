SELECT flight_id, flight_class, price_baht,
       CASE WHEN coalesce(departure_airport, '') = '' OR coalesce(destination_airport, '') = ''
              THEN 'missing_airport'
            WHEN departure_airport = destination_airport THEN 'same_airport'
            WHEN lowest IS NULL THEN 'unknown_class'
            WHEN price_baht IS NULL THEN 'missing_price'
            WHEN price_baht < lowest THEN 'below_band'
            ELSE 'above_band' END AS reason
FROM flights
LEFT JOIN (VALUES ('Economy', 1000), ('Business', 10000), ('First', 30000))
  bands(flight_class, lowest) USING (flight_class)
WHERE flight_id NOT IN (SELECT flight_id FROM ${clean_flights})
