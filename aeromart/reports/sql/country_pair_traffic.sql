SELECT *,
       revenue / nullif(sum(revenue) OVER (PARTITION BY departure_year, dep_country_code), 0)
         AS origin_share
FROM (
  SELECT year(departing_timestamp)::INTEGER AS departure_year, dep_country_code, des_country_code,
         dep_country_code = des_country_code AS domestic,
         count(*) AS bookings, sum(sold)::BIGINT AS seats, sum(paid)::BIGINT AS revenue
  FROM ${priced_wide} GROUP BY ALL
)
