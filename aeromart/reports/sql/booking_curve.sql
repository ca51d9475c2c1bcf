SELECT *,
       sum(seats) OVER (PARTITION BY flight_class ORDER BY days_before DESC)::BIGINT
         AS seats_so_far,
       seats_so_far / nullif(sum(seats) OVER (PARTITION BY flight_class), 0) AS share_sold
FROM (
  SELECT flight_class,
         (epoch_us(departing_timestamp) - epoch_us(booking_timestamp)) // 86400000000
           AS days_before,
         count(*) AS bookings, sum(sold)::BIGINT AS seats
  FROM ${priced_sales} GROUP BY ALL
)
