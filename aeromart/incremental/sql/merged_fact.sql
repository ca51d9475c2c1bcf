WITH merged AS ${flight_table_merge}
SELECT * FROM (WITH flights AS (FROM merged) FROM ${booking_with_flight})
