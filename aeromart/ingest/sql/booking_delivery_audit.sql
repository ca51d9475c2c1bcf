WITH compared AS (
  SELECT file_name, status <> 'ok' OR l.booking_id IS NULL AS refused,
         b.booking_id IS NOT NULL AS known,
         l.booking_timestamp IS NOT DISTINCT FROM b.booking_timestamp
           AND l.flight_id IS NOT DISTINCT FROM b.flight_id
           AND l.customer_id IS NOT DISTINCT FROM b.customer_id
           AND l.quantity IS NOT DISTINCT FROM b.quantity AS same
  FROM ${checked_booking_lines} l
  LEFT JOIN (SELECT DISTINCT * FROM bookings) b ON b.booking_id = l.booking_id
)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (refused) AS refused,
       count(*) FILTER (NOT refused AND NOT known) AS unseen,
       count(*) FILTER (NOT refused AND known AND same) AS resent,
       count(*) FILTER (NOT refused AND known AND NOT same) AS conflicting
FROM compared
GROUP BY file_name
