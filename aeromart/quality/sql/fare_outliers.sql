WITH fares AS ${clean_flights}, markets AS (
  SELECT departure_airport, destination_airport, flight_class,
         quantile_cont(price_baht, 0.25) AS q1, quantile_cont(price_baht, 0.5) AS median_price,
         quantile_cont(price_baht, 0.75) AS q3
  FROM fares GROUP BY ALL HAVING count(*) >= 8
)
SELECT flight_id, departure_airport, destination_airport, flight_class, price_baht,
       q1, median_price, q3
FROM fares JOIN markets USING (departure_airport, destination_airport, flight_class)
WHERE price_baht < q1 - 1.5 * (q3 - q1) OR price_baht > q3 + 1.5 * (q3 - q1)
