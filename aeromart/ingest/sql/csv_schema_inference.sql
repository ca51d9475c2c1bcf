WITH cells AS (
  SELECT file_name,
         unnest(['booking_id', 'booking_timestamp', 'flight_id', 'customer_id', 'quantity'])
           AS column_name,
         nullif(unnest(fields), '') AS field, unnest(integers) AS number, unnest(times) AS instant
  FROM ${typed_booking_lines}
  WHERE len(fields) = 5
)
SELECT file_name, column_name,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN count(number) = count(field) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN count(instant) = count(field) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(field) AS value_count
FROM cells
GROUP BY file_name, column_name
