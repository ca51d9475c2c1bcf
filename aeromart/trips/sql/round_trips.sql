WITH sales AS (SELECT DISTINCT * FROM ${booking_with_flight})
SELECT away.booking_id, away.customer_id, back.booking_id AS return_booking_id,
       (epoch_us(back.departing_timestamp) - epoch_us(away.departing_timestamp)) // 3600000000
         AS hours_between
FROM sales away
JOIN sales back ON back.customer_id = away.customer_id
 AND back.departure_airport = away.destination_airport
 AND back.destination_airport = away.departure_airport
 AND back.departing_timestamp > away.departing_timestamp
 AND back.departing_timestamp <= away.departing_timestamp + INTERVAL 720 HOURS
QUALIFY row_number() OVER (
  PARTITION BY away.booking_id ORDER BY back.departing_timestamp, back.booking_id) = 1
