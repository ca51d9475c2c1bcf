SELECT file_name, line_no, line,
       CASE WHEN len(fields) <> 5 THEN 'field_count'
            WHEN (fields[1] <> '' AND integers[1] IS NULL)
              OR (fields[2] <> '' AND times[2] IS NULL)
              OR (fields[3] <> '' AND integers[3] IS NULL)
              OR (fields[4] <> '' AND integers[4] IS NULL)
              OR (fields[5] <> '' AND integers[5] IS NULL) THEN 'bad_value'
            ELSE 'ok' END AS status,
       integers[1] AS booking_id, times[2] AS booking_timestamp, integers[3] AS flight_id,
       integers[4] AS customer_id, integers[5] AS quantity
FROM ${typed_booking_lines}
