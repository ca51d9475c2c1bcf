WITH slots AS (
  SELECT (n // 24 + 1)::INTEGER AS weekday, (n % 24)::INTEGER AS hour_of_day FROM range(168) t(n)
)
SELECT weekday, hour_of_day, count(flight_id) AS flights,
       coalesce(sum(f.seats), 0)::BIGINT AS seats, coalesce(sum(f.revenue), 0)::BIGINT AS revenue,
       sum(f.seats) / nullif(count(flight_id), 0) AS seats_per_flight
FROM slots
LEFT JOIN ${flight_seats_sold} f
  ON isodow(departing_timestamp) = weekday AND hour(departing_timestamp) = hour_of_day
GROUP BY weekday, hour_of_day
