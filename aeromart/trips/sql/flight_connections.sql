WITH timed AS ${timed_flights}
SELECT a.flight_id, count(b.flight_id) AS connections,
       first(b.flight_id ORDER BY b.departing_timestamp, b.flight_id) AS next_flight_id,
       min(epoch_us(b.departing_timestamp) - epoch_us(a.landing)) // 60000000 AS wait_minutes
FROM timed a
LEFT JOIN timed b ON b.departure_airport = a.destination_airport
 AND b.destination_airport <> a.departure_airport
 AND b.departing_timestamp >= a.landing + INTERVAL 1 HOUR
 AND b.departing_timestamp <= a.landing + INTERVAL 6 HOURS
GROUP BY a.flight_id
