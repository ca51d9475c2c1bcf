SELECT b.*,
       CASE WHEN f.flight_id IS NULL THEN 'unknown_flight'
            WHEN f.flight_id NOT IN (SELECT flight_id FROM ${clean_flights}) THEN 'invalid_flight'
            WHEN booking_timestamp IS NULL OR departing_timestamp IS NULL THEN 'missing_time'
            ELSE 'not_before_departure' END AS reason
FROM bookings b LEFT JOIN flights f ON f.flight_id = b.flight_id
WHERE booking_id NOT IN (SELECT booking_id FROM ${booking_with_flight})
