WITH in_force AS (
  SELECT b.booking_id, u.update_id, u.country_code
  FROM bookings b
  JOIN customer_updates u ON u.customer_id = b.customer_id AND u.updated_at <= b.booking_timestamp
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT b.booking_id, b.customer_id, b.booking_timestamp, u.update_id,
       CASE WHEN u.update_id IS NULL THEN c.country_code ELSE u.country_code END AS country_code
FROM bookings b
LEFT JOIN in_force u ON u.booking_id = b.booking_id
LEFT JOIN airline_customers c ON c.customer_id = b.customer_id
