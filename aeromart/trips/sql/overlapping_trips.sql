WITH trips AS ${timed_sales}
SELECT a.booking_id, a.customer_id, a.flight_id, count(*) AS overlap_count
FROM trips a
JOIN trips b ON b.customer_id = a.customer_id AND b.booking_id <> a.booking_id
 AND b.departing_timestamp < a.landing AND a.departing_timestamp < b.landing
GROUP BY ALL
