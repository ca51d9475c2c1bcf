SELECT 'parquet' AS stored_as, 'zstd' AS compression, * FROM airline_customers
UNION ALL
SELECT 'csv', 'gzip', customer_id, nullif(first_name, ''), nullif(last_name, ''), nullif(email, ''),
       nullif(phone, ''), nullif(country_code, '')
FROM airline_customers
