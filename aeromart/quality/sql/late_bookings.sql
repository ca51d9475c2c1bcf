SELECT *, (epoch_us(newest_before) - epoch_us(booking_timestamp)) // 1000000 AS seconds_late
FROM (
  SELECT *, max(booking_timestamp) OVER (
              ORDER BY booking_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM (SELECT DISTINCT booking_id, booking_timestamp FROM bookings)
)
WHERE booking_timestamp + INTERVAL 24 HOURS < newest_before
