SELECT *,
       departing_timestamp
         + to_hours(CASE WHEN duration_hours BETWEEN 1 AND 14 THEN duration_hours END) AS landing
FROM ${clean_flights}
WHERE departing_timestamp IS NOT NULL AND duration_hours BETWEEN 1 AND 14
