WITH keyed AS (
  SELECT 'airport' AS source, airport_code AS key_value, to_json(a)::VARCHAR AS content
  FROM airports a WHERE country_code IS NOT NULL
  UNION ALL SELECT 'country', iso_code_2_digits, to_json(c)::VARCHAR FROM ${clean_countries} c
  UNION ALL SELECT 'booking', booking_id::VARCHAR, to_json(b)::VARCHAR FROM bookings b
)
SELECT source, key_value, count(*) AS row_count, count(DISTINCT content) AS variants
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
