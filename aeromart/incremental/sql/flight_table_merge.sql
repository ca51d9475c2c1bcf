WITH winners AS (
  SELECT * FROM flight_updates
  WHERE flight_id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT * FROM flights ANTI JOIN winners USING (flight_id)
UNION ALL
SELECT * EXCLUDE (update_id, updated_at, is_deleted) FROM winners WHERE is_deleted IS NOT TRUE
