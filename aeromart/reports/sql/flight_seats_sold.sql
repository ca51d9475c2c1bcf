SELECT f.flight_id, f.flight_class, f.departing_timestamp,
       count(booking_id) AS bookings, count(DISTINCT customer_id) AS customers,
       coalesce(sum(sold), 0)::BIGINT AS seats, coalesce(sum(paid), 0)::BIGINT AS revenue,
       min(booking_timestamp) AS first_booking, max(booking_timestamp) AS last_booking
FROM ${clean_flights} f LEFT JOIN ${priced_sales} s ON s.flight_id = f.flight_id
GROUP BY ALL
