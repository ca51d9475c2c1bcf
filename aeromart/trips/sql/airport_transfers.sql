WITH legs AS ${timed_sales}, last_landings AS (
  SELECT b.booking_id, a.departure_airport <> b.destination_airport AS onward,
         (epoch_us(b.departing_timestamp) - epoch_us(a.landing)) // 60000000 AS minutes
  FROM legs a
  JOIN legs b ON b.customer_id = a.customer_id AND b.departure_airport = a.destination_airport
   AND b.departing_timestamp BETWEEN a.landing + INTERVAL 1 HOUR AND a.landing + INTERVAL 12 HOURS
  QUALIFY row_number() OVER (
    PARTITION BY b.booking_id ORDER BY a.landing DESC, a.booking_id DESC) = 1
)
SELECT departure_airport AS airport_code, year(departing_timestamp)::INTEGER AS departure_year,
       count(*) AS bookings, count(minutes) AS transfers,
       count(minutes) / count(*) AS transfer_share, avg(minutes) AS mean_layover_minutes
FROM legs LEFT JOIN (SELECT * FROM last_landings WHERE onward) USING (booking_id)
GROUP BY ALL
