WITH timed AS ${timed_flights}, instants AS (
  SELECT departing_timestamp AS instant FROM timed
  UNION SELECT landing::DATE::TIMESTAMP FROM timed
), airborne AS (
  SELECT instant, count(*) AS flying
  FROM instants JOIN timed ON departing_timestamp <= instant AND instant < landing
  GROUP BY instant
)
SELECT instant::DATE AS flight_date, flying AS peak_flights, instant AS peak_at
FROM airborne
QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY flying DESC, instant) = 1
