WITH monthly AS (
  SELECT date_trunc('month', departing_timestamp)::DATE AS departure_month, flight_class,
         count(*) AS bookings, count(DISTINCT customer_id) AS customers,
         sum(sold)::BIGINT AS seats, sum(paid)::BIGINT AS revenue
  FROM ${priced_sales} GROUP BY ALL
)
SELECT now.*, earlier.revenue AS revenue_year_before,
       now.revenue / nullif(earlier.revenue, 0) AS year_ratio
FROM monthly now
LEFT JOIN monthly earlier ON earlier.flight_class = now.flight_class
 AND earlier.departure_month = now.departure_month - INTERVAL 12 MONTHS
