WITH airport AS (SELECT * FROM airports WHERE country_code IS NOT NULL),
country AS ${clean_countries},
s2 AS (SELECT booking_id FROM bookings JOIN flights USING (flight_id)),
s3 AS (SELECT booking_id FROM bookings JOIN ${clean_flights} USING (flight_id)),
s4 AS ${booking_with_flight},
s5 AS (SELECT s4.*, country_code AS dep FROM s4 JOIN airport ON airport_code = departure_airport),
s6 AS (SELECT s5.*, country_code AS des FROM s5 JOIN airport ON airport_code = destination_airport),
s7 AS (SELECT s6.* FROM s6 JOIN country ON iso_code_2_digits = dep),
s8 AS (SELECT s7.* FROM s7 JOIN country ON iso_code_2_digits = des),
s9 AS (SELECT booking_id, country_code FROM s8 JOIN airline_customers USING (customer_id)),
s10 AS (SELECT booking_id FROM s9 JOIN country ON iso_code_2_digits = country_code)
SELECT 1 AS step_no, 'all bookings' AS step_name, count(*) AS row_count,
       count(DISTINCT booking_id) AS bookings FROM bookings
UNION ALL SELECT 2, 'flight is known', count(*), count(DISTINCT booking_id) FROM s2
UNION ALL SELECT 3, 'flight is valid', count(*), count(DISTINCT booking_id) FROM s3
UNION ALL SELECT 4, 'booked before departure', count(*), count(DISTINCT booking_id) FROM s4
UNION ALL SELECT 5, 'departure airport is listed', count(*), count(DISTINCT booking_id) FROM s5
UNION ALL SELECT 6, 'destination airport is listed', count(*), count(DISTINCT booking_id) FROM s6
UNION ALL SELECT 7, 'departure country is listed', count(*), count(DISTINCT booking_id) FROM s7
UNION ALL SELECT 8, 'destination country is listed', count(*), count(DISTINCT booking_id) FROM s8
UNION ALL SELECT 9, 'customer is known', count(*), count(DISTINCT booking_id) FROM s9
UNION ALL SELECT 10, 'customer''s country is listed', count(*), count(DISTINCT booking_id) FROM s10
