WITH cells AS (
  SELECT 'flights' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM flights)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'bookings', * FROM (SELECT COLUMNS(*)::VARCHAR FROM bookings)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'airline_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM airline_customers)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'airports', * FROM (SELECT COLUMNS(*)::VARCHAR FROM airports)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'countries', * FROM (SELECT COLUMNS(*)::VARCHAR FROM countries)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
  SELECT table_name, column_name, data_type FROM information_schema.columns
  WHERE table_name IN ('flights', 'bookings', 'airline_customers', 'airports', 'countries')
)
SELECT d.table_name, d.column_name, count(c.column_name) AS row_count,
       count(c.column_name) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       min(CASE data_type WHEN 'BIGINT' THEN cell::BIGINT END) AS min_number,
       max(CASE data_type WHEN 'BIGINT' THEN cell::BIGINT END) AS max_number,
       min(CASE data_type WHEN 'TIMESTAMP' THEN cell::TIMESTAMP END) AS min_time,
       max(CASE data_type WHEN 'TIMESTAMP' THEN cell::TIMESTAMP END) AS max_time,
       max(CASE data_type WHEN 'VARCHAR' THEN length(cell) END) AS max_length
FROM declared d
LEFT JOIN cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
GROUP BY ALL
