WITH sales AS ${priced_sales}, favourites AS (
  SELECT customer_id, destination_airport AS top_destination
  FROM sales GROUP BY customer_id, destination_airport
  QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY count(*) DESC, destination_airport) = 1
)
SELECT customer_id, count(booking_id) AS bookings, coalesce(sum(sold), 0)::BIGINT AS seats,
       coalesce(sum(paid), 0)::BIGINT AS revenue,
       min(booking_timestamp) AS first_booking, max(booking_timestamp) AS last_booking,
       ((SELECT max(booking_timestamp) FROM sales)::DATE - max(booking_timestamp)::DATE)::INTEGER
         AS days_since_last,
       top_destination
FROM airline_customers LEFT JOIN sales USING (customer_id) LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id, top_destination
