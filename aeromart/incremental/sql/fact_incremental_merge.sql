WITH before AS (SELECT DISTINCT * FROM ${booking_with_flight}),
after AS (SELECT DISTINCT * FROM ${merged_fact})
SELECT booking_id, coalesce(before.flight_id, after.flight_id) AS flight_id,
       CASE WHEN before.flight_id IS NULL THEN 'insert'
            WHEN after.flight_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       before.price_baht AS old_price_baht, after.price_baht AS new_price_baht,
       before.departing_timestamp AS old_departing_timestamp,
       after.departing_timestamp AS new_departing_timestamp
FROM before FULL JOIN after USING (booking_id)
WHERE booking_id NOT IN (SELECT booking_id FROM (FROM before INTERSECT FROM after))
