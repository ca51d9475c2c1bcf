WITH purchases AS (SELECT DISTINCT * FROM bookings)
SELECT b.booking_id, b.customer_id, b.flight_id, b.quantity, a.booking_id AS repeats_booking_id,
       (epoch_us(b.booking_timestamp) - epoch_us(a.booking_timestamp)) // 1000000 AS seconds_after
FROM purchases a JOIN purchases b USING (customer_id, flight_id, quantity)
WHERE (a.booking_timestamp, a.booking_id) < (b.booking_timestamp, b.booking_id)
  AND b.booking_timestamp <= a.booking_timestamp + INTERVAL 2 MINUTES
QUALIFY row_number() OVER (
  PARTITION BY b.booking_id ORDER BY a.booking_timestamp DESC, a.booking_id DESC) = 1
