SELECT f.*, b.booking_id, b.booking_timestamp, b.customer_id, b.quantity
FROM ${clean_flights} f
JOIN bookings b ON b.flight_id = f.flight_id AND b.booking_timestamp < f.departing_timestamp
