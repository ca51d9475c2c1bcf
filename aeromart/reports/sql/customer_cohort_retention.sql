WITH sales AS (
  SELECT *, date_trunc('month', min(booking_timestamp) OVER (PARTITION BY customer_id))::DATE
              AS cohort_month
  FROM ${priced_sales} WHERE customer_id IS NOT NULL
), sizes AS (
  SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL
)
SELECT cohort_month,
       date_diff('month', cohort_month, booking_timestamp::DATE)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(paid)::BIGINT AS revenue
FROM sales JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
