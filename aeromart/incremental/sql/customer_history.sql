WITH states AS (
  SELECT *, NULL::TIMESTAMP AS valid_from FROM airline_customers
  UNION ALL
  SELECT * EXCLUDE (update_id, updated_at), updated_at FROM customer_updates
  WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY update_id DESC) = 1
), versions AS (
  SELECT * FROM states
  QUALIFY [first_name, last_name, email, phone, country_code] IS DISTINCT FROM
          lag([first_name, last_name, email, phone, country_code])
            OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, row_number() OVER life AS version_no,
       first_name, last_name, email, phone, country_code,
       valid_from, lead(valid_from) OVER life AS valid_to
FROM versions
WINDOW life AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
