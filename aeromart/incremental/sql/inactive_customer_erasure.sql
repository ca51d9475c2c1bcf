WITH active AS (
  SELECT customer_id FROM bookings WHERE booking_timestamp >= TIMESTAMP '2020-01-01'
  UNION
  SELECT customer_id FROM customer_updates WHERE updated_at >= TIMESTAMP '2020-01-01'
), stored AS (
  SELECT 'update' AS source, * FROM customer_updates
  UNION ALL BY NAME
  SELECT 'customer' AS source, * FROM airline_customers
)
SELECT source, update_id, updated_at, s.customer_id,
       CASE WHEN a.customer_id IS NOT NULL THEN first_name END AS first_name,
       CASE WHEN a.customer_id IS NOT NULL THEN last_name END AS last_name,
       CASE WHEN a.customer_id IS NOT NULL THEN email END AS email,
       CASE WHEN a.customer_id IS NOT NULL THEN phone END AS phone,
       country_code, a.customer_id IS NULL AS erased
FROM stored s LEFT JOIN active a ON a.customer_id = s.customer_id
