SELECT departure_year,
       row_number() OVER (
         PARTITION BY departure_year
         ORDER BY revenue DESC, departure_airport, destination_airport)::INTEGER AS position,
       departure_airport, destination_airport, flights, seats, revenue
FROM (
  SELECT year(departing_timestamp)::INTEGER AS departure_year,
         departure_airport, destination_airport, count(DISTINCT flight_id) AS flights,
         sum(sold)::BIGINT AS seats, sum(paid)::BIGINT AS revenue
  FROM ${priced_sales} GROUP BY ALL
)
QUALIFY position <= 10
