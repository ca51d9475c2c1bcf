SELECT CASE grouping(dep_country_code, dep_city_name, departure_airport)
         WHEN 0 THEN 'airport' WHEN 1 THEN 'city' WHEN 3 THEN 'country' ELSE 'total' END AS level,
       dep_country_code, dep_city_name, departure_airport,
       count(*) AS bookings, count(DISTINCT customer_id) AS customers,
       coalesce(sum(sold), 0)::BIGINT AS seats, coalesce(sum(paid), 0)::BIGINT AS revenue
FROM ${priced_wide}
GROUP BY ROLLUP (dep_country_code, dep_city_name, departure_airport)
