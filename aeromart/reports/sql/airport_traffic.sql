WITH flown AS (
  SELECT f.*, year(f.departing_timestamp)::INTEGER AS departure_year, s.seats
  FROM ${clean_flights} f JOIN ${flight_seats_sold} s ON s.flight_id = f.flight_id
  WHERE f.departing_timestamp IS NOT NULL
), leaving AS (
  SELECT departure_airport AS airport_code, departure_year, count(*) AS departures,
         count(DISTINCT destination_airport) AS destinations, sum(seats) AS seats_out
  FROM flown GROUP BY ALL
), reaching AS (
  SELECT destination_airport AS airport_code, departure_year, count(*) AS arrivals,
         sum(seats) AS seats_in
  FROM flown GROUP BY ALL
)
SELECT airport_code, departure_year, coalesce(departures, 0) AS departures,
       coalesce(arrivals, 0) AS arrivals, coalesce(destinations, 0) AS destinations,
       coalesce(seats_out, 0)::BIGINT AS seats_out, coalesce(seats_in, 0)::BIGINT AS seats_in
FROM leaving FULL JOIN reaching USING (airport_code, departure_year)
