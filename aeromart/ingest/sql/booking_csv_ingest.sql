WITH checked AS ${checked_booking_lines}
SELECT file_name, status, line AS bad_line, NULL::BIGINT AS booking_id,
       NULL::TIMESTAMP AS booking_timestamp, NULL::BIGINT AS flight_id,
       NULL::BIGINT AS customer_id, NULL::BIGINT AS quantity
FROM checked WHERE status <> 'ok'
UNION ALL
SELECT file_name, status, NULL, booking_id, booking_timestamp, flight_id, customer_id, quantity
FROM checked WHERE status = 'ok'
