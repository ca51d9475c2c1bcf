WITH sales AS (SELECT *, booking_timestamp::DATE AS booking_date FROM ${priced_sales}),
calendar AS (
  SELECT unnest(generate_series(min(booking_date), max(booking_date), INTERVAL 1 DAY))::DATE
           AS booking_date
  FROM sales
), daily AS (
  SELECT booking_date, count(booking_id) AS bookings, coalesce(sum(sold), 0)::BIGINT AS seats,
         coalesce(sum(paid), 0)::BIGINT AS revenue
  FROM calendar LEFT JOIN sales USING (booking_date) GROUP BY ALL
)
SELECT *, sum(revenue) OVER (ORDER BY booking_date ROWS 6 PRECEDING)::BIGINT AS revenue_7_days,
       sum(revenue) OVER (PARTITION BY year(booking_date) ORDER BY booking_date)::BIGINT
         AS revenue_year_to_date
FROM daily
