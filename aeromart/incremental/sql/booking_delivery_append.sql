SELECT DISTINCT *, NULL::VARCHAR AS source_file FROM bookings
UNION ALL
SELECT booking_id, booking_timestamp, flight_id, customer_id, quantity, file_name
FROM ${checked_booking_lines}
WHERE status = 'ok' AND booking_id IS NOT NULL
  AND booking_id NOT IN (SELECT booking_id FROM bookings)
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY file_name, line_no) = 1
