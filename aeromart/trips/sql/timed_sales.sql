SELECT DISTINCT booking_id, customer_id, f.*
FROM bookings b JOIN ${timed_flights} f ON f.flight_id = b.flight_id
WHERE booking_timestamp < departing_timestamp AND customer_id IS NOT NULL
