WITH split AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS fields
  FROM booking_csv
  WHERE line NOT IN ('', 'booking_id,booking_timestamp,flight_id,customer_id,quantity')
)
SELECT *,
       [CASE WHEN regexp_full_match(f, '-?[0-9]+') THEN TRY_CAST(f AS BIGINT) END
        FOR f IN fields] AS integers,
       [CASE WHEN regexp_full_match(
                    f, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                  AND f NOT LIKE '0000%'
             THEN TRY_CAST(f AS TIMESTAMP) END
        FOR f IN fields] AS times
FROM split
