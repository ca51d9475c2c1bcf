WITH sold AS (
  SELECT flight_id, sum(sold) AS seats FROM (SELECT DISTINCT * FROM ${priced_sales}) GROUP BY ALL
), loads AS (
  SELECT flight_id, departure_airport, destination_airport,
         CASE WHEN seat_capacity > 0 THEN seat_capacity END AS seat_capacity,
         coalesce(seats, 0)::BIGINT AS seats_sold
  FROM ${clean_flights} LEFT JOIN sold USING (flight_id) LEFT JOIN flight_capacity USING (flight_id)
)
SELECT *, seats_sold / seat_capacity AS load_factor, seats_sold > seat_capacity AS oversold,
       sum(seats_sold) FILTER (seat_capacity IS NOT NULL) OVER route / sum(seat_capacity) OVER route
         AS route_load_factor
FROM loads
WINDOW route AS (PARTITION BY departure_airport, destination_airport)
