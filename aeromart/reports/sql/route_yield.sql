WITH parsed AS (
  SELECT airport_code, coordinates,
         TRY_CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE) AS lat,
         TRY_CAST(trim(split_part(coordinates, ',', 2)) AS DOUBLE) AS lon
  FROM airports
  WHERE regexp_full_match(coordinates, ' *-?\d+(\.\d+)? *, *-?\d+(\.\d+)? *')
), places AS (
  SELECT * FROM parsed WHERE abs(lat) <= 90 AND abs(lon) <= 180
  QUALIFY row_number() OVER (PARTITION BY airport_code ORDER BY coordinates) = 1
), routes AS (
  SELECT departure_airport, destination_airport,
         sum(sold)::BIGINT AS seats, sum(paid)::BIGINT AS revenue
  FROM ${priced_sales} GROUP BY ALL
), measured AS (
  SELECT routes.*,
         CASE WHEN a.lat IS NOT NULL AND b.lat IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
         END AS distance_km
  FROM routes
  LEFT JOIN places a ON a.airport_code = departure_airport
  LEFT JOIN places b ON b.airport_code = destination_airport
)
SELECT *, revenue / nullif(seats * distance_km, 0) AS baht_per_seat_km FROM measured
