WITH versions AS (
  SELECT DISTINCT * FROM flight_updates WHERE flight_id IS NOT NULL AND updated_at IS NOT NULL
  UNION ALL SELECT NULL, NULL, false, * FROM flights
), compared AS (
  SELECT *, is_deleted IS NOT TRUE AS live,
         coalesce(lag(is_deleted IS NOT TRUE) OVER life, false) AS was_live,
         departure_airport IS DISTINCT FROM lag(departure_airport) OVER life
           OR destination_airport IS DISTINCT FROM lag(destination_airport) OVER life AS rerouted,
         departing_timestamp IS DISTINCT FROM lag(departing_timestamp) OVER life
           OR duration_hours IS DISTINCT FROM lag(duration_hours) OVER life AS retimed,
         price_baht IS DISTINCT FROM lag(price_baht) OVER life
           OR flight_class IS DISTINCT FROM lag(flight_class) OVER life AS repriced
  FROM versions
  WINDOW life AS (PARTITION BY flight_id ORDER BY updated_at NULLS FIRST, update_id)
)
SELECT date_trunc('month', updated_at)::DATE AS update_month,
       CASE WHEN was_live AND NOT live THEN 'cancelled'
            WHEN live AND NOT was_live THEN 'added'
            WHEN live AND rerouted THEN 'rerouted'
            WHEN live AND retimed THEN 'retimed'
            WHEN live AND repriced THEN 'repriced'
            ELSE 'no_effect' END AS change_type,
       count(*) AS updates, count(DISTINCT flight_id) AS flights
FROM compared
WHERE update_id IS NOT NULL
GROUP BY ALL
