SELECT cus_country_code, count(DISTINCT customer_id) AS customers,
       sum(if(flight_class = 'Economy', sold, 0))::BIGINT AS economy_seats,
       sum(if(flight_class = 'Business', sold, 0))::BIGINT AS business_seats,
       sum(if(flight_class = 'First', sold, 0))::BIGINT AS first_seats,
       sum(if(dep_country_code = cus_country_code, sold, 0))::BIGINT AS home_departure_seats,
       sum(paid)::BIGINT AS revenue
FROM ${priced_wide}
GROUP BY cus_country_code
